SELECT portfolio, pool_cut_off_date, loan_identifier, sum(loss) AS lifetime_loss
FROM projected_losses
GROUP BY ALL
