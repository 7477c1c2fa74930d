SELECT
    pool_cut_off_date, loan_identifier, borrower_identifier, account_status,
    if(type_of_guarantee_provider = 7, 'NHG', 'Non-NHG') AS segment,
    arrears_balance AS own_arrears,
    round(sum(arrears_balance) OVER borrower, 8) AS total_arrears,
    100 * arrears_balance / sum(current_balance) OVER borrower AS ratio,
    current_balance,
    sum(current_balance) OVER borrower AS borrower_balance,
    coalesce(account_status IS NOT NULL AND arrears_balance >= 5, false) AS listed
FROM esma_tape_load
WHERE current_balance > 0
WINDOW borrower AS (PARTITION BY pool_cut_off_date, borrower_identifier)
