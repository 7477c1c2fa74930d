WITH detailed AS (
    SELECT r.*, t.balance, t.undrawn, t.grade, t.date_of_loan_maturity,
        t.initial_pd / 100 AS first_pd, round(t.mpd / 0.0329)::INT AS dpd,
        r.portfolio = 'B' AND e.pool_identifier = '471' AS in_subsidiary,
        r.stage = 3 AND t.pd < 100 AND (r.portfolio = 'A' OR r.report_date <= '2026-07-31')
            AS pulled_down,
        if(r.stage = 3 AND l.streak IS NOT NULL, (
            SELECT min(d.pool_cut_off_date) FROM arrears_lists d
            WHERE d.portfolio = r.portfolio AND d.borrower_identifier = r.borrower_identifier
              AND d.bucket = 'default' AND d.pool_cut_off_date <= r.report_date), NULL) AS dxnpe
    FROM (SELECT *, calc_date AS pool_cut_off_date FROM revised_provision_run) r
    JOIN staging_triggers t USING (portfolio, pool_cut_off_date, loan_identifier)
    JOIN active_exposures e USING (portfolio, pool_cut_off_date, loan_identifier)
    LEFT JOIN arrears_lists l USING (portfolio, pool_cut_off_date, loan_identifier)
)
SELECT
    'mortgage' AS portfolio, report_date AS reportdate, calc_date, NULL::VARCHAR AS entityno,
    d.loan_identifier AS instrument_id, 'mortgage' AS instrument_type, 'credit' AS instrument,
    borrower_identifier AS itemno, 'yes' AS is_ifrs, if(in_subsidiary, 'NLD', 'EU') AS country,
    if(in_subsidiary, 'subsidiary', 'parent') AS legalentity, 'mortgage' AS product_flag,
    balance AS on_balance_ead, undrawn AS off_balance_eod, ead, 0 AS isoffbalance,
    if(pulled_down, 18, d.grade)::VARCHAR AS currentrating, d.pd,
    (CASE WHEN first_pd IS NULL THEN 18 WHEN 100 * first_pd > 60.86 THEN 17
          WHEN 100 * first_pd < 0.01 THEN 1
          ELSE (SELECT min(grade) FROM master_scale WHERE 100 * first_pd <= bound)
     END)::VARCHAR AS initialrating,
    first_pd AS initial_pd, dpd, NULL::DOUBLE AS ccf,
    if(balance < 0, 0.05, s.lgd_weighted / 100) AS lgd, date_of_loan_maturity AS maturitydate,
    stage, ecl, ecl_off, ecl_on, if(stage = 3, 'J', 'N') AS ausfl,
    if(stage = 3, coalesce(dxnpe, last_day(calc_date - dpd)), NULL) AS dxaud,
    'ABC'[stage] AS risgr, dxnpe, NULL::DATE AS dxfbe, NULL::VARCHAR AS fbsfi,
    if(stage = 3, '1801', '1808') AS imsfi, if(stage = 3, '3292', '3293') AS pfsfi,
    CASE WHEN dpd > 730 THEN '3282' WHEN dpd > 365 THEN '3280' WHEN dpd > 180 THEN '2785'
         WHEN dpd > 90 THEN '2792' WHEN dpd > 30 THEN '5032' ELSE '3295' END AS tpdfi,
    NULL::VARCHAR AS scra_cluster, NULL::VARCHAR AS due_dilligence,
    stage_reason AS ifrs_stage_reason, forbearance_flag, d.portfolio AS book
FROM detailed d JOIN scenario_risk s USING (portfolio, pool_cut_off_date, loan_identifier)
