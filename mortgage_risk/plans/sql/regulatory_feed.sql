WITH dated AS (
    SELECT f.*,
        f.portfolio = 'B' AND e.pool_identifier = '471' AS in_subsidiary,
        (SELECT min(grade) FROM master_scale WHERE 100 * initial_pd <= bound) AS initial_grade,
        if(stage = 3 AND l.streak IS NOT NULL, (
            SELECT min(d.pool_cut_off_date) FROM arrears_lists d
            WHERE d.portfolio = f.portfolio AND d.borrower_identifier = f.borrower_identifier
              AND d.bucket = 'default' AND d.pool_cut_off_date <= f.report_date), NULL) AS dxnpe
    FROM (SELECT *, calc_date AS pool_cut_off_date FROM finance_feed) f
    JOIN active_exposures e USING (portfolio, pool_cut_off_date, loan_identifier)
    LEFT JOIN arrears_lists l USING (portfolio, pool_cut_off_date, loan_identifier)
)
SELECT
    report_date, portfolio, loan_identifier, calc_date, borrower_identifier,
    if(in_subsidiary, 'subsidiary', 'parent') AS legal_entity,
    if(in_subsidiary, 'NLD', 'EU') AS country,
    stage, if(stage = 3 AND d.pd < 1, 18, rating) AS rating,
    CASE WHEN initial_pd IS NULL THEN 18 WHEN 100 * initial_pd > 60.86 THEN 17
         WHEN 100 * initial_pd < 0.01 THEN 1 ELSE initial_grade END AS initial_rating,
    dpd, onbalance_ead, offbalance_ead, onbalance_ead + offbalance_ead AS ead, initial_pd,
    if(stage = 3 AND d.pd < 1, 1, d.pd) AS pd, lgd, ecl_on, ecl_off,
    ecl_on + coalesce(ecl_off, 0) AS ecl,
    'ABC'[stage] AS risgr, if(stage = 3, 'J', 'N') AS ausfl,
    if(stage = 3, '1801', '1808') AS imsfi, if(stage = 3, '3292', '3293') AS pfsfi,
    CASE WHEN dpd > 730 THEN '3282' WHEN dpd > 365 THEN '3280' WHEN dpd > 180 THEN '2785'
         WHEN dpd > 90 THEN '2792' WHEN dpd > 30 THEN '5032' ELSE '3295' END AS tpdfi,
    dxnpe, if(stage = 3, coalesce(dxnpe, last_day(calc_date - dpd)), NULL) AS dxaud
FROM dated d
