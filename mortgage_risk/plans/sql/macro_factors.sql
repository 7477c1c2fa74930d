WITH c AS (
    SELECT map(list(key1), list(value)) AS c FROM parameter_values WHERE parameter_set = 'pd_factor'
), k AS (
    SELECT map(list(key1), list(value)) AS k
    FROM parameter_values
    WHERE parameter_set = 'collateral_index'
)
SELECT
    reference_date,
    exp(c['constant'] + c['d_ur'] * d_ur + c['d_ir'] * d_ir) AS pd_factor,
    exp(k['constant'] + k['d_hpi'] * d_hpi + k['d_gdp'] * d_gdp) AS index_base,
    exp(k['constant'] + k['d_hpi'] * d_hpi + k['d_gdp'] * d_gdp_down) AS index_down,
    exp(k['constant'] + k['d_hpi'] * d_hpi + k['d_gdp'] * d_gdp_neu) AS index_neu,
    exp(k['constant'] + k['d_hpi'] * d_hpi + k['d_gdp'] * d_gdp_up) AS index_up
FROM macro_input_load, c, k
