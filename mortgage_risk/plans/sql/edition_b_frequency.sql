WITH own AS (
    SELECT e.* REPLACE (coalesce(loan_term <= 24, false) AS bridge), interest,
        streak AS mpd, ratio, energy_label, ltv_band, original_ltv_band, term_band
    FROM active_exposures e
    JOIN affordability USING (portfolio, pool_cut_off_date, loan_identifier)
    JOIN energy_labels USING (portfolio, pool_cut_off_date, loan_identifier)
    JOIN risk_bands USING (portfolio, pool_cut_off_date, loan_identifier)
    LEFT JOIN arrears_list_b USING (pool_cut_off_date, loan_identifier)
    WHERE portfolio = 'B'
), classed AS (
    SELECT *,
        1200 * (sum(if(bridge, 0, original_balance / nullif(loan_term, 0))) OVER borrower
                + sum(interest) OVER borrower) / nullif(income, 0) AS dti,
        CASE WHEN loan_term IS NULL THEN NULL WHEN dti < 20 THEN '1' WHEN dti < 30 THEN '2'
             WHEN dti < 40 THEN '3' WHEN dti < 50 THEN '4' ELSE '5' END AS dti_class
    FROM own
    WINDOW borrower AS (PARTITION BY pool_cut_off_date, borrower_identifier)
), grids AS (
    SELECT map(list([parameter_set, key1, key2]), list(value)) AS grid FROM parameter_values
)
SELECT
    portfolio, pool_cut_off_date, loan_identifier, account_status AS status, mpd, bridge,
    least(100, if(energy_label IN ('A', 'B'), 0, 0.34) + 100 * greatest(
        if(bridge, 0, grid[['ff_baseline', ltv_band, dti_class]])
        * if(bridge OR payment_type <> 6, 1, grid[['io_adjustment', original_ltv_band, term_band]])
        * grid[['income_adjustment', coalesce(borrowers_employment_status, 10)::VARCHAR, '']],
        CASE WHEN account_status IN (2, 3) AND mpd >= 3 AND ratio >= 0.95 THEN 1
             WHEN mpd > 4 AND arrears_balance > 5 THEN 0.55
             ELSE grid[['arrears_floor', mpd::VARCHAR, '']] END)) AS ff,
    borrower_identifier IN (
        SELECT key1 FROM model_parameters WHERE parameter_set = 'forced_default') AS forced
FROM classed, grids
