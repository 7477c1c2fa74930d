SELECT
    portfolio, pool_cut_off_date, count(*) AS tranches,
    count(*) FILTER (p.status IS DISTINCT FROM v.status) AS status_differs,
    count(*) FILTER (p.mpd <> coalesce(v.mpd, 0)) AS past_due_differs,
    count(*) FILTER (e.bridge <> v.bridge) AS bridge_differs,
    count(*) FILTER (s.grade IS DISTINCT FROM v.grade) AS grade_differs,
    count(*) FILTER (abs(s.lgd_weighted - v.lgd_weighted) > 1e-9) AS lgd_differs,
    coalesce(sum(s.one_year_loss), 0) AS base_loss,
    coalesce(sum(v.one_year_loss), 0) AS variant_loss,
    variant_loss - base_loss AS loss_drift,
    100 * loss_drift / nullif(base_loss, 0) AS loss_drift_pct
FROM scenario_risk s
JOIN past_due_status p USING (portfolio, pool_cut_off_date, loan_identifier)
JOIN active_exposures e USING (portfolio, pool_cut_off_date, loan_identifier)
JOIN edition_risk v USING (portfolio, pool_cut_off_date, loan_identifier)
GROUP BY portfolio, pool_cut_off_date
