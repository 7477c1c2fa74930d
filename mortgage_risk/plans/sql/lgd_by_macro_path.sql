WITH shared AS (
    SELECT *,
        balance / nullif(borrower_balance, 0) * sum(current_valuation_amount) OVER (
            PARTITION BY portfolio, pool_cut_off_date, borrower_identifier) AS collateral
    FROM active_exposures
    JOIN exposure_macro_factors USING (portfolio, pool_cut_off_date, loan_identifier)
    JOIN energy_labels USING (portfolio, pool_cut_off_date, loan_identifier)
), paths AS (
    SELECT *, unnest(['base', 'down', 'neu', 'up']) AS path,
        unnest([index_base, index_down, index_neu, index_up]) AS price_index
    FROM shared
)
SELECT
    portfolio, pool_cut_off_date, loan_identifier, path, collateral,
    greatest(guarantee, price_index * collateral * if(energy_label IN ('A', 'B', 'C'), 1, 0.963)
        * after_costs) AS recovery,
    if(bridge, 0, greatest(5, 100 * (1 - cure_rate)
        * greatest(0, 1 - recovery / nullif(balance, 0)))) AS lgd
FROM paths
