SELECT projected_losses.*
FROM projected_losses JOIN ifrs9_staging USING (portfolio, pool_cut_off_date, loan_identifier)
WHERE stage = 2
