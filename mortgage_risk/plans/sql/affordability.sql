WITH own AS (
    SELECT e.*, t.debt_service_coverage_ratio,
        e.current_interest_rate / 1200 AS r,
        balance - undrawn AS drawn,
        (drawn + greatest(0, e.payment_due - drawn * r)) * r AS interest,
        if(bridge, 0, e.original_balance / nullif(e.loan_term, 0)) AS redemption
    FROM active_exposures e LEFT JOIN ecb_tape_load t USING (pool_cut_off_date, loan_identifier)
)
SELECT
    portfolio, pool_cut_off_date, loan_identifier, interest, redemption,
    if(bridge, 0, sum(redemption) OVER borrower + sum(interest) OVER borrower) AS debt_service,
    if(bridge OR balance = 0, 0, 1200 * debt_service / nullif(income, 0)) AS dti,
    CASE WHEN portfolio = 'A' THEN debt_service_coverage_ratio WHEN bridge THEN 0
         ELSE income / 12 / nullif(sum(payment_due) OVER borrower, 0) END AS dscr
FROM own
WINDOW borrower AS (PARTITION BY portfolio, pool_cut_off_date, borrower_identifier)
