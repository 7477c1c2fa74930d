SELECT report_date, portfolio, stage, stage_reason, count(*) AS tranches, sum(ead) AS ead,
    sum(ecl) AS ecl
FROM revised_provision_run
WHERE portfolio = 'B' AND stage_reason IS NOT NULL
GROUP BY ALL
