WITH RECURSIVE months AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY loan_identifier ORDER BY pool_cut_off_date) AS n
    FROM arrears_amounts_b
), states AS (
    SELECT DISTINCT
        NULL::DATE AS pool_cut_off_date, loan_identifier, NULL::VARCHAR AS borrower_identifier,
        NULL::VARCHAR AS bucket, NULL::INT AS streak, NULL::DATE AS last_arrears_date,
        0::BIGINT AS n
    FROM months
    UNION ALL
    SELECT
        pool_cut_off_date, loan_identifier, borrower_identifier,
        CASE WHEN cured THEN if(datediff('month', since, pool_cut_off_date) > 12, NULL, 'probation')
             WHEN NOT listed THEN NULL
             WHEN account_status IN (2, 3) AND run >= 3
             THEN CASE WHEN ratio >= 0.95 THEN 'default' WHEN run = 3 THEN '3' ELSE '>3' END
             WHEN was = 'default' AND total_arrears > 5 THEN 'default'
             ELSE run::VARCHAR END,
        if(cured, 0, run), if(cured, since, pool_cut_off_date), n
    FROM (
        SELECT m.*,
            if(m.pool_cut_off_date = last_day(s.pool_cut_off_date + 1), s.bucket, NULL) AS was,
            if(was IS NULL, 1, s.streak + 1) AS run,
            was IN ('default', 'probation') AND m.total_arrears = 0 AS cured,
            s.last_arrears_date AS since
        FROM states s JOIN months m ON m.loan_identifier = s.loan_identifier AND m.n = s.n + 1)
)
SELECT * EXCLUDE (n) FROM states WHERE bucket IS NOT NULL
