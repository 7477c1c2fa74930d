WITH opening AS (
    SELECT * REPLACE (last_day(pool_cut_off_date + 1) AS pool_cut_off_date)
    FROM expected_credit_loss
), compared AS (
    SELECT portfolio, pool_cut_off_date FROM opening
    INTERSECT
    SELECT portfolio, pool_cut_off_date FROM expected_credit_loss
), moves AS (
    SELECT portfolio, pool_cut_off_date,
        coalesce(o.stage, 0) AS from_stage, coalesce(c.stage, 0) AS to_stage, count(*) AS tranches,
        coalesce(sum(o.ead), 0) AS opening_ead, coalesce(sum(c.ead), 0) AS closing_ead,
        coalesce(sum(o.ecl), 0) AS opening_ecl, coalesce(sum(c.ecl), 0) AS closing_ecl
    FROM opening o
    FULL JOIN expected_credit_loss c USING (portfolio, pool_cut_off_date, loan_identifier)
    GROUP BY ALL
)
FROM moves SEMI JOIN compared USING (portfolio, pool_cut_off_date)
