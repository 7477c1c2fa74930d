WITH long AS (
    FROM (SELECT DISTINCT * EXCLUDE (unemployment_rate_hist_m) FROM macro_scenarios)
    UNPIVOT INCLUDE NULLS (
        value FOR series IN (COLUMNS(* EXCLUDE (tnc_country, scenario_date, reference_date))))
), latest AS (
    SELECT tnc_country, scenario_date, series, arg_max(value, reference_date) AS last_known
    FROM long
    WHERE NOT isnan(value)
    GROUP BY ALL
), filled AS (
    SELECT * EXCLUDE (last_known) REPLACE (if(NOT isnan(value), value, last_known) AS value)
    FROM long LEFT JOIN latest USING (tnc_country, scenario_date, series)
)
FROM filled PIVOT (any_value(value) FOR series IN (
    'real_gdp_growth_rate_hist_q', 'inflation_rate_hist_q', 'unemployment_rate_hist_q',
    'nominal_rhpi_hist_q', 'mortgage_interest_rate_hist_m', 'real_gdp_growth_rate_fcst_q',
    'real_gdp_growth_rate_fcst_q_scen_down', 'real_gdp_growth_rate_fcst_q_scen_neu',
    'real_gdp_growth_rate_fcst_q_scen_up'))
