SELECT
    portfolio, pool_cut_off_date, loan_identifier, borrower_identifier, borrower_balance,
    sum(if(bridge, balance, 0)) OVER borrower AS borrower_bridge_balance,
    sum(current_valuation_amount) OVER borrower AS borrower_valuation,
    borrower_balance / nullif(income, 0) AS debt_ratio,
    sum(if(bridge, 0, balance)) OVER borrower / nullif(income, 0) AS debt_ratio_without_bridge
FROM active_exposures
WINDOW borrower AS (PARTITION BY portfolio, pool_cut_off_date, borrower_identifier)
