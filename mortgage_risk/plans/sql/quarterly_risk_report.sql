WITH amounts AS (
    SELECT report_date, portfolio, sum(coalesce(ead, 0)) / 1000 AS exposure_k,
        sum(if(bridge, ead, 0)) / 1000 AS bridge_k, sum(offbalance_ead) / 1000 AS off_balance_k,
        sum(if(stage = 3, ead, 0)) / 1000 AS npl_k, sum(coalesce(ecl, 0)) / 1000 AS ecl_k
    FROM reported_exposures
    WHERE month(report_date) IN (3, 6, 9, 12)
    GROUP BY ALL
)
SELECT a.*, avg_lti, s.borrowers, wa_ltv, wa_pd, wa_lgd, roe_pct,
    coalesce(d.borrowers, 0) AS default_borrowers
FROM amounts a
JOIN loan_to_income USING (report_date, portfolio)
LEFT JOIN portfolio_stats s
  ON s.portfolio = a.portfolio AND s.pool_cut_off_date = a.report_date AND s.segment = 'total'
LEFT JOIN arrears_stats d
  ON d.portfolio = a.portfolio AND d.pool_cut_off_date = a.report_date AND d.segment = 'total'
 AND d.bucket = 'default'
