SELECT
    e.portfolio, e.pool_cut_off_date, e.loan_identifier,
    if(e.arrears_balance = 0, 1, e.account_status) AS status,
    CASE WHEN e.portfolio = 'B' THEN (
             SELECT coalesce(max(streak), 0) FROM arrears_list_b l
             WHERE l.pool_cut_off_date = e.pool_cut_off_date
               AND l.borrower_identifier = e.borrower_identifier)
         WHEN e.arrears_balance = 0 OR t.date_last_current IS NULL THEN 0
         ELSE datediff(
             'month', t.date_last_current, coalesce(t.date_last_in_arrears, e.pool_cut_off_date))
    END::INT AS mpd,
    100 * e.arrears_balance / nullif(e.borrower_balance, 0) AS arrears_ratio
FROM active_exposures e LEFT JOIN ecb_tape_load t USING (pool_cut_off_date, loan_identifier)
