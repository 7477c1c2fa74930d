WITH sums AS (
    SELECT report_date, coalesce(sum(ead), 0) AS exposure, coalesce(sum(ecl), 0) AS ecl,
        coalesce(sum(ead) FILTER (stage = 3), 0) AS npl_exposure,
        coalesce(sum(ead) FILTER (segment = 'NHG'), 0) AS nhg_exposure,
        coalesce(sum(ead) FILTER (segment <> 'NHG' AND current_loan_to_value > 80), 0)
            AS high_ltv_exposure
    FROM reported_exposures
    GROUP BY ALL
)
SELECT *,
    100 * ecl / nullif(exposure, 0) AS ecl_pct,
    100 * npl_exposure / nullif(exposure, 0) AS npl_pct,
    100 * nhg_exposure / nullif(exposure, 0) AS nhg_pct,
    100 * high_ltv_exposure / nullif(exposure, 0) AS high_ltv_pct
FROM sums
