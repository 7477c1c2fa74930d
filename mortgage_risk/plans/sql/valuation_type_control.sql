SELECT pool_cut_off_date, borrower_identifier, property_identifier,
    kd_srt_tax_oms AS valuation_type, count(DISTINCT loan_identifier) AS tranches
FROM esma_tape_load JOIN latest_collateral_links ON vlgnr_ondrpnd::VARCHAR = property_identifier
WHERE kd_srt_tax_oms NOT IN ('Desktoptaxatie', 'Taxatierapport', 'Geen', 'WOZ Beschikking')
GROUP BY ALL
