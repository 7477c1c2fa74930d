WITH years AS (
    SELECT portfolio, pool_cut_off_date, loan_identifier, payment_type, rate, lgd_weighted,
        balance AS e, remaining_term AS term, pd / 100 AS p, 1 + rate / 1200 AS g,
        unnest(range(37))::INT AS t
    FROM staging_triggers
)
SELECT
    portfolio, pool_cut_off_date, loan_identifier, t AS period,
    p * pow(1 - p, t) AS marginal_pd,
    CASE WHEN payment_type = 2 OR payment_type = 1 AND rate = 0
         THEN if(coalesce(term, 0) = 0, 0, greatest(0, e * (1 - t / term)))
         WHEN payment_type = 1 AND t = 0 THEN e
         WHEN payment_type = 1
         THEN e * (pow(g, term) - pow(g, least(t, term))) / nullif(pow(g, term) - 1, 0)
         WHEN payment_type = 6 THEN if(t <= term, e, 0) END AS ead,
    if(rate = -100 AND t > 0, NULL, pow(1 + rate / 100, -t)) AS discount,
    marginal_pd * lgd_weighted / 100 * ead * discount AS loss
FROM years
