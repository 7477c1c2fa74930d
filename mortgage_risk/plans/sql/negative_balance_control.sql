SELECT DISTINCT pool_cut_off_date, loan_identifier, t.current_balance, retained_amount,
    try_cast(a.current_balance AS DOUBLE) AS delivered_balance,
    delivered_balance >= 0 AS caused_by_deposit
FROM esma_tape_load t JOIN esma_assemble a USING (pool_cut_off_date, loan_identifier)
WHERE portfolio = 'B' AND t.current_balance < 0
