SELECT
    portfolio, pool_cut_off_date, count(*) AS tranches,
    tranches - count(base) AS no_baseline, tranches - count(io) AS no_interest_only_factor,
    tranches - count(employment) AS no_employment_factor,
    tranches - count(ff_floor) AS no_arrears_floor,
    tranches - count(energy_label) AS no_energy_label,
    tranches - count(collateral) AS no_collateral, tranches - count(pd_factor) AS no_macro_factor,
    tranches - count(pd) AS unrated, sum(if(pd IS NULL, balance, 0)) AS unrated_balance
FROM active_exposures
JOIN foreclosure_frequency USING (portfolio, pool_cut_off_date, loan_identifier)
JOIN energy_labels USING (portfolio, pool_cut_off_date, loan_identifier)
JOIN exposure_macro_factors USING (portfolio, pool_cut_off_date, loan_identifier)
JOIN probability_of_default USING (portfolio, pool_cut_off_date, loan_identifier)
JOIN loss_given_default USING (portfolio, pool_cut_off_date, loan_identifier)
GROUP BY portfolio, pool_cut_off_date
