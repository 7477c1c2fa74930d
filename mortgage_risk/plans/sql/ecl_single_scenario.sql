WITH recognised AS (
    SELECT *, balance AS e, remaining_term AS term,
        first_value(pd) OVER history AS initial_pd,
        coalesce(
            current_interest_rate, first_value(current_interest_rate IGNORE NULLS) OVER history
        ) AS rate
    FROM active_exposures
    JOIN past_due_status USING (portfolio, pool_cut_off_date, loan_identifier)
    JOIN probability_of_default USING (portfolio, pool_cut_off_date, loan_identifier)
    JOIN loss_given_default USING (portfolio, pool_cut_off_date, loan_identifier)
    WHERE portfolio = 'A' AND balance > 0
    WINDOW history AS (PARTITION BY loan_identifier, borrower_identifier ORDER BY pool_cut_off_date)
), lifetimes AS (
    SELECT *, 1 + rate / 1200 AS g,
        [CASE WHEN p = 0 THEN 0 WHEN p < 100 OR term >= 0
              THEN nullif(100 * (1 - pow(1 - p / 100, term)), '-inf') END
         FOR p IN [initial_pd, pd]] AS lifetime
    FROM recognised
    WHERE rate IS NOT NULL
), staged AS (
    SELECT *,
        max(CASE WHEN pd = 100 THEN 3
                 WHEN mpd >= 2 AND arrears_balance > 0 AND pd < 100
                   OR lifetime[2] > 3 * lifetime[1] OR grade BETWEEN 15 AND 17 THEN 2
                 ELSE 1 END) OVER (PARTITION BY pool_cut_off_date, borrower_identifier) AS stage
    FROM lifetimes
)
SELECT
    pool_cut_off_date, loan_identifier, borrower_identifier, stage, e AS ead, pd, lgd,
    CASE WHEN stage = 1 THEN pd / 100 * lgd / 100 * e
         WHEN stage = 2 THEN list_sum([
             pd / 100 * pow(1 - pd / 100, t) * lgd / 100
             * if(rate = -100 AND t > 0, NULL, pow(1 + rate / 100, -t))
             * CASE WHEN payment_type = 2 OR payment_type = 1 AND rate = 0
                    THEN if(coalesce(term, 0) = 0, 0, greatest(0, e * (1 - t / term)))
                    WHEN payment_type = 1 AND t = 0 THEN e
                    WHEN payment_type = 1
                    THEN e * (pow(g, term) - pow(g, least(t, term))) / nullif(pow(g, term) - 1, 0)
                    WHEN payment_type = 6 THEN if(t <= term, e, 0) END
             FOR t IN range(37)])
         WHEN pd = 100 AND term > 0 THEN lgd / 100 * e END AS ecl
FROM staged
