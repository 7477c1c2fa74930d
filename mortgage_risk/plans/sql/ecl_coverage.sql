SELECT report_date, onbalance_ead, ecl_on, coverage_pct
FROM ecl_by_stage
WHERE portfolio = 'all' AND stage_group = 'total'
