FROM (
    SELECT 'borrower_properties' AS check_name, borrower_identifier AS subject,
        count(DISTINCT property_identifier) AS occurrences
    FROM esma_tape_load WHERE pool_cut_off_date = '2026-07-31' GROUP BY ALL
    UNION ALL
    SELECT 'duplicate_links', concat(nr_lnng, '/', vlgnr_ondrpnd), count(*)
    FROM latest_collateral_links WHERE vlgnr_ondrpnd IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'loan_collaterals', loannumber::VARCHAR, count(*) FROM latest_collateral GROUP BY ALL
)
WHERE occurrences > 1
