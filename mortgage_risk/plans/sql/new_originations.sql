SELECT portfolio, loan_identifier, borrower_identifier, loan_origination_date,
    original_balance AS commitment
FROM (
    SELECT 'A' AS portfolio, * FROM ecb_tape_load
    UNION ALL BY NAME
    SELECT 'B' AS portfolio, * FROM esma_tape_load
)
WHERE pool_cut_off_date = '2026-08-31' AND loan_origination_date >= '2026-01-01'
