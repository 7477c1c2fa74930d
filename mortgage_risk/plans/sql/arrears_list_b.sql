WITH RECURSIVE runs AS (
    SELECT *, 1 AS streak, if(total_arrears > 5, pool_cut_off_date, NULL) AS first_date,
        '1' AS bucket
    FROM arrears_amounts_b
    WHERE listed
    UNION ALL
    SELECT a.*, r.streak + 1,
        coalesce(r.first_date, if(a.total_arrears > 5, a.pool_cut_off_date, NULL)),
        CASE WHEN a.account_status IN (2, 3) AND r.streak >= 2
             THEN CASE WHEN a.ratio >= 0.95 THEN 'default' WHEN r.streak = 2 THEN '3' ELSE '>3' END
             WHEN r.bucket = 'default' AND a.total_arrears > 5 THEN 'default'
             ELSE (r.streak + 1)::VARCHAR END
    FROM runs r JOIN arrears_amounts_b a
      ON a.listed AND a.loan_identifier = r.loan_identifier
     AND a.pool_cut_off_date = last_day(r.pool_cut_off_date + 1)
)
SELECT
    pool_cut_off_date, loan_identifier, borrower_identifier, segment, bucket, account_status,
    streak, first_date, own_arrears, total_arrears, ratio, current_balance, borrower_balance
FROM runs
QUALIFY streak = max(streak) OVER (PARTITION BY pool_cut_off_date, loan_identifier)
