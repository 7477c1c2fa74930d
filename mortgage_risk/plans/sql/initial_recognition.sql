WITH rated AS (
    FROM active_exposures
    JOIN probability_of_default USING (portfolio, pool_cut_off_date, loan_identifier)
), firsts AS (
    SELECT
        e.portfolio, e.pool_cut_off_date, e.loan_identifier,
        min(h.pool_cut_off_date) AS first_month,
        coalesce(any_value(e.current_interest_rate),
            arg_min(h.current_interest_rate, h.pool_cut_off_date)
                FILTER (h.borrower_identifier = e.borrower_identifier)) AS rate,
        arg_min_null(h.pd, h.pool_cut_off_date) AS initial_pd,
        e.pd, e.remaining_term
    FROM rated e JOIN rated h
      ON h.portfolio = e.portfolio AND h.loan_identifier = e.loan_identifier
     AND h.pool_cut_off_date <= e.pool_cut_off_date
     AND (e.portfolio = 'B' OR h.borrower_identifier = e.borrower_identifier)
    GROUP BY ALL
)
SELECT * EXCLUDE (remaining_term),
    CASE WHEN initial_pd = 0 THEN 0 WHEN initial_pd < 100 OR remaining_term >= 0
         THEN nullif(100 * (1 - pow(1 - initial_pd / 100, remaining_term)), '-inf')
    END AS initial_lifetime_pd,
    CASE WHEN pd = 0 THEN 0 WHEN pd < 100 OR remaining_term >= 0
         THEN nullif(100 * (1 - pow(1 - pd / 100, remaining_term)), '-inf')
    END AS lifetime_pd
FROM firsts
