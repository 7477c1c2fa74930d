SELECT layer, portfolio, pool_cut_off_date, count(*) AS row_count, sum(amount) AS amount
FROM (
    SELECT 'tape' AS layer, 'A' AS portfolio, pool_cut_off_date, current_balance AS amount
    FROM ecb_tape_load
    UNION ALL SELECT 'tape', 'B', pool_cut_off_date, current_balance FROM esma_tape_load
    UNION ALL SELECT 'arrears', portfolio, pool_cut_off_date, streak FROM arrears_lists
    UNION ALL SELECT 'risk', portfolio, pool_cut_off_date, one_year_loss FROM loss_given_default
    UNION ALL SELECT 'ecl', portfolio, pool_cut_off_date, ecl FROM expected_credit_loss
)
WHERE pool_cut_off_date <= '2026-08-31'
GROUP BY ALL
