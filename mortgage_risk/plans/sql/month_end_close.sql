SELECT
    report_date, portfolio, stage, count(*) AS tranches,
    count(DISTINCT borrower_identifier) AS borrowers, count(*) - count(f.ecl) AS unpriced,
    sum(f.onbalance_ead) AS onbalance_ead, sum(f.offbalance_ead) AS offbalance_ead,
    sum(f.ecl) AS ecl,
    100 * sum(f.ecl) / nullif(sum(f.onbalance_ead) + sum(f.offbalance_ead), 0) AS coverage_pct
FROM regulatory_feed f
GROUP BY ALL
