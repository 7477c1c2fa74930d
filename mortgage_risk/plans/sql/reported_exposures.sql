SELECT f.*, e.* EXCLUDE (portfolio, loan_identifier, borrower_identifier)
FROM regulatory_feed f JOIN active_exposures e
  ON e.portfolio = f.portfolio AND e.loan_identifier = f.loan_identifier
 AND e.pool_cut_off_date = f.calc_date
