SELECT
    portfolio, pool_cut_off_date, loan_identifier, s.borrower_identifier, stage,
    balance AS ead, pd, lgd_weighted AS lgd,
    CASE WHEN stage = 1 THEN pd / 100 * lgd / 100 * ead
         WHEN stage = 2 THEN lifetime_loss
         WHEN portfolio = 'B' OR pd = 100 AND remaining_term > 0 THEN lgd / 100 * ead END AS ecl
FROM ifrs9_staging s
JOIN staging_triggers USING (portfolio, pool_cut_off_date, loan_identifier)
JOIN lifetime_losses USING (portfolio, pool_cut_off_date, loan_identifier)
