WITH live AS (
    SELECT 'A' AS portfolio, *, current_balance - coalesce(retained_amount, 0) AS balance
    FROM ecb_tape_load
    WHERE account_status <> 4 AND current_balance <> 0
    UNION ALL BY NAME
    SELECT 'B' AS portfolio, *, current_balance AS balance
    FROM esma_tape_load
    WHERE current_balance <> 0
)
SELECT
    portfolio, pool_cut_off_date, loan_identifier, borrower_identifier, pool_identifier,
    if(type_of_guarantee_provider = 7, 'NHG', 'Non-NHG') AS segment,
    coalesce(loan_term <= if(portfolio = 'A', 24, 30), false) AS bridge,
    balance,
    coalesce(retained_amount, 0) AS undrawn,
    primary_income + coalesce(secondary_income, 0) AS income,
    round(sum(balance) OVER (PARTITION BY portfolio, pool_cut_off_date, borrower_identifier), 6)
        AS borrower_balance,
    if(segment = 'NHG', greatest(0, current_balance - 0.1 * original_balance), 0) AS guarantee,
    if(segment = 'NHG', 0.075 * balance,
       0.35 * balance + 0.4 * greatest(0, balance - 0.8 * current_valuation_amount)) AS rwa,
    datediff('year', pool_cut_off_date, date_of_loan_maturity)::INT AS remaining_term,
    account_status, number_months_in_arrears, borrowers_employment_status, loan_term, payment_type,
    arrears_balance, payment_due, original_balance, current_interest_rate, original_loan_to_value,
    current_loan_to_value, current_valuation_amount, date_of_loan_maturity, interest_revision_date_1
FROM live
