WITH RECURSIVE amounts AS MATERIALIZED (
    SELECT
        pool_cut_off_date, loan_identifier, borrower_identifier, account_status,
        if(type_of_guarantee_provider = 7, 'NHG', 'Non-NHG') AS segment,
        arrears_balance / count(*) OVER borrower AS own_arrears,
        arrears_balance AS total_arrears,
        100 * arrears_balance / sum(current_balance) OVER borrower AS ratio,
        current_balance,
        sum(current_balance) OVER borrower AS borrower_balance
    FROM ecb_tape_load
    WHERE current_balance > 0
    WINDOW borrower AS (PARTITION BY pool_cut_off_date, borrower_identifier)
    QUALIFY account_status IS NOT NULL AND own_arrears >= 5
), runs AS (
    SELECT *, 1 AS streak, pool_cut_off_date AS first_date, '1' AS bucket
    FROM amounts
    WHERE total_arrears > 5
    UNION ALL
    SELECT a.*, r.streak + 1, r.first_date,
        CASE WHEN a.account_status IN (2, 3) AND r.streak >= 2
             THEN CASE WHEN a.ratio >= 0.95 THEN 'default' WHEN r.streak = 2 THEN '3' ELSE '>3' END
             WHEN r.bucket = 'default' AND a.total_arrears > 5 THEN 'default'
             ELSE (r.streak + 1)::VARCHAR END
    FROM runs r JOIN amounts a
      ON a.loan_identifier = r.loan_identifier AND a.borrower_identifier = r.borrower_identifier
     AND a.pool_cut_off_date = last_day(r.pool_cut_off_date + 1)
)
SELECT
    pool_cut_off_date, loan_identifier, borrower_identifier, segment, bucket, account_status,
    streak, first_date, own_arrears, total_arrears, ratio, current_balance, borrower_balance
FROM runs
QUALIFY streak = max(streak) OVER (PARTITION BY pool_cut_off_date, loan_identifier)
