SELECT * EXCLUDE (portfolio, loan_number) REPLACE (
    100 * original_loan_to_value AS original_loan_to_value,
    100 * current_loan_to_value AS current_loan_to_value,
    nullif(retained_amount, 0) AS retained_amount,
    if(arrears_balance <= 5, NULL, round(number_months_in_arrears / 30)::INT)
        AS number_months_in_arrears)
FROM esma_typed_rows
WHERE portfolio = 'A'
