SELECT borrower_identifier, loan_identifier, min(pool_cut_off_date) AS default_date,
    default_date BETWEEN '2026-06-25' AND '2026-09-15' AS in_period
FROM esma_tape_load
WHERE account_status = 3
GROUP BY ALL
