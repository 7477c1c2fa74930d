SELECT
    portfolio, pool_cut_off_date, loan_identifier, macro_factors.* EXCLUDE (reference_date),
    (SELECT value FROM parameter_values
     WHERE parameter_set = 'portfolio' AND key1 = 'cure_rate') AS cure_rate,
    1 - (SELECT value FROM parameter_values
         WHERE parameter_set = 'foreclosure_discount' AND key1 = 'sale_adjustment')
      - (SELECT value FROM parameter_values
         WHERE parameter_set = 'foreclosure_discount' AND key1 = 'variable_cost') AS after_costs
FROM active_exposures
LEFT JOIN macro_factors ON reference_date = if(
    portfolio = 'A', pool_cut_off_date, last_day(pool_cut_off_date - INTERVAL 1 MONTH))
