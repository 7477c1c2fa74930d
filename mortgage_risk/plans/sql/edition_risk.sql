WITH frequencies AS (
    FROM edition_b_frequency
    UNION ALL
    SELECT portfolio, pool_cut_off_date, loan_identifier, status, mpd, bridge,
        coalesce(ff, 100 * base), annual_ff = 100
    FROM foreclosure_frequency
    JOIN past_due_status USING (portfolio, pool_cut_off_date, loan_identifier)
    JOIN active_exposures USING (portfolio, pool_cut_off_date, loan_identifier)
    WHERE portfolio = 'A'
), estimated AS (
    SELECT f.*, balance,
        if(ff >= 100 OR forced, 100, 100 * (1 - pow(1 - ff / 100, 0.1428571))) AS annual_ff,
        if(annual_ff = 100, 100, annual_ff / nullif(1 - cure_rate, 0) * pd_factor) AS pd_pit,
        collateral * if(energy_label IN ('A', 'B', 'C'), 1, 0.963) * after_costs AS proceeds,
        [index_down, index_neu, index_up] AS indices, guarantee, cure_rate
    FROM frequencies f
    JOIN active_exposures USING (portfolio, pool_cut_off_date, loan_identifier)
    JOIN exposure_macro_factors USING (portfolio, pool_cut_off_date, loan_identifier)
    JOIN energy_labels USING (portfolio, pool_cut_off_date, loan_identifier)
    JOIN loss_given_default USING (portfolio, pool_cut_off_date, loan_identifier)
), graded AS (
    SELECT *,
        coalesce(
            if(pd_pit < 0.01, 1, (SELECT min(grade) FROM master_scale WHERE pd_pit <= bound)),
            if(annual_ff = 100 OR status = 3, 18, NULL)) AS grade,
        [if(bridge, 0, greatest(5, 100 * (1 - cure_rate) * greatest(
            0, 1 - greatest(guarantee, i * proceeds) / nullif(balance, 0))))
         FOR i IN indices] AS lgds
    FROM estimated
)
SELECT
    portfolio, pool_cut_off_date, loan_identifier, status, mpd, bridge, grade,
    0.0225 * lgds[1] + 0.955 * lgds[2] + 0.0225 * lgds[3] AS lgd_weighted,
    CASE WHEN grade = 1 THEN 0 WHEN grade = 18 AND (portfolio = 'A' OR annual_ff = 100) THEN 100
         ELSE pd END / 100 * lgd_weighted / 100 * balance AS one_year_loss
FROM graded LEFT JOIN master_scale USING (grade)
