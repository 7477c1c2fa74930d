WITH constants AS (
    SELECT map(list(key1), list(value)) AS c FROM parameter_values WHERE parameter_set = 'portfolio'
)
SELECT
    portfolio, pool_cut_off_date, segment, balance, roe_pct,
    wa_coupon - if(portfolio = 'A', 100 * c['servicing_cost'], 0.28) AS net_coupon_pct,
    100 * one_year_loss / nullif(balance, 0) AS loss_pct,
    rwa * c['required_equity'] AS capital,
    100 * (balance * (wa_coupon / 100 - if(portfolio = 'A', c['fixed_cost'], 0.0028))
           - one_year_loss) / nullif(capital, 0) AS roe_after_loss_pct
FROM portfolio_stats, constants
