WITH first_property AS (
    FROM esma_assemble
    QUALIFY row_number() OVER (
        PARTITION BY portfolio, pool_cut_off_date, loan_identifier ORDER BY property_identifier) = 1
), pooled AS (
    SELECT * REPLACE (
        if(portfolio = 'A' AND original_balance LIKE 'ND%', '0', original_balance)
            AS original_balance,
        if(portfolio = 'A' AND current_balance LIKE 'ND%', '0', current_balance) AS current_balance)
    FROM first_property
    WHERE pool_additional_date NOT LIKE 'ND%'
), codes AS (
    SELECT map(list(key1 || ':' || key2), list(value::INT)) AS ecb
    FROM parameter_values
    WHERE parameter_set = 'esma_code'
), typed AS (
    SELECT
        portfolio, pool_cut_off_date, loan_identifier, borrower_identifier, pool_identifier,
        property_identifier,
        left(loan_identifier, 7) AS loan_number,
        p.interest_rate_type AS rate_code,
        ecb['borrowers_employment_status:' || borrowers_employment_status]
            AS borrowers_employment_status,
        ecb['purpose:' || purpose] AS purpose,
        ecb['payment_type:' || payment_type] AS payment_type,
        ecb['principal_payment_frequency:' || principal_payment_frequency]
            AS principal_payment_frequency,
        ecb['interest_rate_type:' || interest_rate_type] AS interest_rate_type,
        ecb['account_status:' || account_status] AS account_status,
        ecb['occupancy_type:' || occupancy_type] AS occupancy_type,
        ecb['property_type:' || property_type] AS property_type,
        ecb['original_valuation_type:' || original_valuation_type] AS original_valuation_type,
        ecb['current_valuation_type:' || current_valuation_type] AS current_valuation_type,
        ecb['type_of_guarantee_provider:' || type_of_guarantee_provider]
            AS type_of_guarantee_provider,
        if(p.payment_type = 'BLLT', 1, 2) AS repayment_method,
        try_cast(regexp_extract(
            COLUMNS(['loan_term', 'interest_rate_reset_interval', 'number_months_in_arrears']),
            '^ *(-?\d{1,9})(\.0+)? *$', 1) AS INT),
        try_cast(regexp_extract(COLUMNS([
            'primary_income', 'secondary_income', 'original_balance', 'current_balance',
            'deposit_amount', 'payment_due', 'debt_to_income', 'current_interest_rate',
            'current_interest_rate_margin', 'original_loan_to_value', 'valuation_amount',
            'current_loan_to_value', 'current_valuation_amount', 'arrears_balance']),
            '^ *(-?\d{1,15}(\.\d+)?) *$', 1) AS DOUBLE),
        try_strptime(
            regexp_extract(
                portfolio || COLUMNS([
                    'loan_origination_date', 'date_of_loan_maturity', 'interest_revision_date_1',
                    'valuation_date']).trim(' '),
                '^(A\d\d-\d\d-(19|2\d)\d\d|B(19|2\d)\d\d-\d\d-\d\d)$'),
            ['A%d-%m-%Y', 'B%Y-%m-%d'])::DATE
    FROM pooled p, codes
)
SELECT
    * EXCLUDE (
        rate_code, arrears_balance, loan_origination_date, date_of_loan_maturity,
        interest_revision_date_1, valuation_date)
    REPLACE (
        round(current_balance - coalesce(deposit_amount, 0), 8) AS current_balance,
        CASE WHEN rate_code IN ('FXRL', 'FXPR', 'FLCF') THEN coalesce(current_interest_rate, 0)
             WHEN rate_code IN ('FLIF', 'FINX', 'CAPP', 'FLFL', 'FLCA')
             THEN current_interest_rate_margin
        END AS current_interest_rate_margin)
    RENAME (deposit_amount AS retained_amount),
    arrears_balance,
    lag(arrears_balance, 1) OVER tranche AS arrears_1_month_ago,
    lag(arrears_balance, 2) OVER tranche AS arrears_2_months_ago,
    loan_origination_date, date_of_loan_maturity, interest_revision_date_1, valuation_date
FROM typed
WINDOW tranche AS (PARTITION BY portfolio, loan_identifier ORDER BY pool_cut_off_date)
