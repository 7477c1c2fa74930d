WITH delivered AS (
    SELECT 'A' AS portfolio, pool_cut_off_date, pool_identifier, loan_identifier,
        current_balance AS gross
    FROM ecb_tape_load
    UNION ALL
    SELECT 'B', pool_cut_off_date, pool_identifier, loan_identifier,
        current_balance + coalesce(retained_amount, 0)
    FROM esma_tape_load
)
SELECT
    portfolio, pool_cut_off_date, pool_identifier, count(*) AS delivered_tranches,
    count(stage) AS reported_tranches, coalesce(sum(gross), 0) AS delivered_balance,
    coalesce(sum(ead), 0) AS reported_ead,
    round(coalesce(sum(gross) FILTER (stage IS NULL), 0), 2) AS unreported_balance,
    coalesce(sum(ecl), 0) AS ecl
FROM delivered
LEFT JOIN (SELECT *, calc_date AS pool_cut_off_date FROM regulatory_feed)
    USING (portfolio, pool_cut_off_date, loan_identifier)
GROUP BY ALL
