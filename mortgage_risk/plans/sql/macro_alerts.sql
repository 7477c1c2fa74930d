WITH series AS (
    SELECT DISTINCT
        scenario_date, reference_date,
        if(isnan(unemployment_rate_hist_m), NULL, unemployment_rate_hist_m) AS jobless_m,
        if(isnan(unemployment_rate_hist_q), NULL, unemployment_rate_hist_q) AS jobless_q,
        if(isnan(inflation_rate_hist_q), NULL, inflation_rate_hist_q) AS inflation,
        if(isnan(mortgage_interest_rate_hist_m), NULL, mortgage_interest_rate_hist_m) AS rate
    FROM macro_scenarios
    WHERE tnc_country = 'NLD'
), changes AS (
    SELECT *,
        round(rate - lag(rate, 12) OVER vintage, 4) AS rate_12,
        round(rate - lag(rate, 4) OVER vintage, 4) AS rate_4,
        round(jobless_q - lag(jobless_q, 4) OVER vintage, 4) AS jobless_4
    FROM series
    WINDOW vintage AS (PARTITION BY scenario_date ORDER BY reference_date)
)
SELECT 'monthly' AS rule_set, scenario_date, reference_date, rate_12 AS rate_change,
    CASE WHEN jobless_m >= 5 THEN 'unemployment' WHEN inflation >= 6 THEN 'inflation'
         WHEN rate_12 >= 3 THEN 'rate' ELSE 'pass' END AS flag
FROM changes
WHERE reference_date <= scenario_date AND (jobless_m IS NOT NULL OR rate IS NOT NULL)
UNION ALL
SELECT 'quarterly', scenario_date, reference_date, rate_4,
    CASE WHEN jobless_q > 5 OR jobless_4 > 5 THEN 'unemployment' WHEN rate_4 > 2.5 THEN 'rate'
         WHEN inflation > 6 THEN 'inflation' ELSE 'pass' END AS flag
FROM changes
WHERE flag <> 'pass' OR jobless_4 < -5
