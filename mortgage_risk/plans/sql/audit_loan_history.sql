WITH requests AS (FROM extract_records WHERE base_name = 'audit_request')
SELECT
    pool_cut_off_date, loan_identifier, t.borrower_identifier,
    (row_number() OVER (PARTITION BY loan_identifier ORDER BY pool_cut_off_date DESC) - 1)::INT
        AS months_back,
    t.account_status, bucket, arrears_balance, original_balance, t.current_balance,
    valuation_amount, current_valuation_amount
FROM esma_tape_load t LEFT JOIN arrears_list_b USING (pool_cut_off_date, loan_identifier)
WHERE loan_number IN (SELECT field['loannumber'] FROM requests)
   OR t.borrower_identifier IN (SELECT field['nr_pers'] FROM requests)
