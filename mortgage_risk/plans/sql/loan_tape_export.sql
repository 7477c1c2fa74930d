SELECT
    report_date, portfolio, r.loan_identifier, calc_date, r.borrower_identifier, legal_entity,
    pool_identifier, segment, if(payment_type = 6, 'bullet', 'non-bullet') AS repayment_type,
    CASE WHEN stage = 3 THEN 'problem loan' WHEN stage = 2 AND dpd >= 60 THEN 'intensified mgmnt'
         ELSE 'ordinary' END AS management_stage,
    ltv_band, forbearance_flag, bridge, stage, rating, dpd, remaining_term, dti_class, ead,
    r.pd, r.lgd, ecl, balance + undrawn AS commitment, current_loan_to_value, dti, dscr,
    ff / 100 AS ff, annual_ff / 100 AS annual_ff, pd_ttc / 100 AS pd_ttc, pd_pit / 100 AS pd_pit,
    collateral, recovery, l.lgd AS base_lgd, forborne_exposure
FROM reported_exposures r
JOIN affordability USING (portfolio, pool_cut_off_date, loan_identifier)
JOIN risk_bands USING (portfolio, pool_cut_off_date, loan_identifier)
JOIN foreclosure_frequency USING (portfolio, pool_cut_off_date, loan_identifier)
JOIN probability_of_default USING (portfolio, pool_cut_off_date, loan_identifier)
JOIN loss_given_default l USING (portfolio, pool_cut_off_date, loan_identifier)
ASOF LEFT JOIN forbearance_register_merge f
  ON f.loan_identifier = r.loan_identifier AND r.report_date >= f.pool_cut_off_date
