WITH valuations AS (
    SELECT etl_updated, unnest(collaterals, max_depth := 2) FROM bo_loans
), earliest AS (
    SELECT nr_lnng::VARCHAR AS loan_number,
        first(v.bedr_vov ORDER BY etl_updated, vlgnr_ondrpnd, v.bedr_vov) AS worth
    FROM latest_collateral_links JOIN valuations v USING (vlgnr_ondrpnd)
    WHERE v.bedr_vov IS NOT NULL
    GROUP BY ALL
)
SELECT pool_cut_off_date, loan_identifier, borrower_identifier, original_balance,
    coalesce(original_balance::DECIMAL(30, 8) > 0.98 * worth::DECIMAL(24, 2), false) AS breach,
    if(breach, worth, NULL) AS earliest_valuation
FROM esma_tape_load LEFT JOIN earliest USING (loan_number)
