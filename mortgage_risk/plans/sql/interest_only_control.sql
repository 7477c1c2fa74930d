WITH tape AS (
    SELECT pool_cut_off_date, property_identifier, unnest(['borrower', 'loan']) AS grain,
        unnest([borrower_identifier, loan_number]) AS subject,
        if(payment_type = 6 AND loan_term > 30, original_balance::DECIMAL(30, 8), NULL) AS amount
    FROM esma_tape_load
), debts AS (
    SELECT pool_cut_off_date, grain, subject, coalesce(sum(amount), 0)::DOUBLE AS interest_only
    FROM tape
    GROUP BY ALL
), borrower_values AS (
    SELECT pool_cut_off_date, grain, subject, sum(worth) AS worth
    FROM (SELECT DISTINCT * EXCLUDE (amount) FROM tape WHERE grain = 'borrower')
    JOIN (
        SELECT collateralindexnumber::VARCHAR AS property_identifier, max(marketvalue) AS worth
        FROM latest_collateral GROUP BY ALL
    ) USING (property_identifier)
    GROUP BY ALL
), loan_values AS (
    SELECT 'loan' AS grain, loannumber::VARCHAR AS subject, sum(appliedmarketvalue) AS worth
    FROM (
        FROM latest_collateral
        QUALIFY row_number() OVER (
            PARTITION BY collateralindexnumber
            ORDER BY applicationindexnumber DESC, loannumber) = 1)
    GROUP BY ALL
)
SELECT debts.*, ceil(coalesce(b.worth, l.worth))::DOUBLE AS valuation
FROM debts
LEFT JOIN borrower_values b USING (pool_cut_off_date, grain, subject)
LEFT JOIN loan_values l USING (grain, subject)
WHERE interest_only > 0.5 * valuation
