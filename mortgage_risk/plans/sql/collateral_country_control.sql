SELECT DISTINCT pool_cut_off_date, loan_identifier, country, borrower_identifier
FROM esma_tape_load JOIN mo_collateral ON loan_number = loannumber::VARCHAR
WHERE country <> 'NL'
