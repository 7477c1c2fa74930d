WITH texts AS (
    SELECT field['loan_identifier'] AS loan_identifier,
        field['borrower_identifier'] AS borrower_identifier,
        try_cast(regexp_extract(field['pool_cut_off_date'], '^(19|2\d)\d\d-\d\d-\d\d$') AS DATE)
            AS pool_cut_off_date,
        field['original_balance'] AS n_original, field['net_current_balance'] AS n_net,
        field['retained_amount'] AS n_retained, field['current_loan_to_value'] AS n_ltv,
        field['pd'] AS n_pd, field['lgd'] AS n_lgd, field['ecl'] AS n_ecl
    FROM extract_records
    WHERE base_name = 'loan_purchases'
), purchases AS (
    SELECT loan_identifier, borrower_identifier, pool_cut_off_date,
        try_cast(
            regexp_extract(replace(COLUMNS('^n_'), ',', '.'), '^-?\d{1,15}(\.\d+)?$') AS DOUBLE)
    FROM texts
    WHERE pool_cut_off_date IS NOT NULL
), deposits AS (
    SELECT DISTINCT pool_cut_off_date, loan_identifier, borrower_identifier,
        try_cast(regexp_extract(deposit_amount, '^ *(-?\d{1,15}(\.\d+)?) *$', 1) AS DOUBLE) AS held
    FROM esma_assemble
    WHERE portfolio = 'B'
)
SELECT
    pool_cut_off_date, count(*) AS records, count(DISTINCT borrower_identifier) AS borrowers,
    count(DISTINCT loan_identifier) AS tranches, sum(n_original) AS original_balance,
    sum(n_net) AS net_current_balance, sum(n_retained) AS retained_amount, sum(held) AS deposit,
    sum(n_net - coalesce(held, 0)) AS net_less_deposit, avg(n_ltv) AS avg_ltv,
    100 * avg(n_pd) AS avg_pd, 100 * avg(n_lgd) AS avg_lgd,
    100 * sum(n_ecl) / nullif(sum(n_net), 0) AS ecl_pct
FROM purchases LEFT JOIN deposits USING (pool_cut_off_date, loan_identifier, borrower_identifier)
GROUP BY ALL
