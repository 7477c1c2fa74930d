WITH tape AS (FROM esma_tape_load WHERE pool_cut_off_date = '2026-08-31')
SELECT 'tape_only' AS side, loan_identifier, borrower_identifier, property_identifier,
    loan_origination_date, original_balance, current_balance
FROM tape ANTI JOIN tape_from_sources USING (loan_identifier)
UNION ALL
SELECT 'source_only', loan_identifier, nr_klnt::VARCHAR, vlgnr_ondrpnd::VARCHAR, dtm_ing_lnngdl,
    bedr_hfdsm_lnngdl::DOUBLE, balance::DOUBLE
FROM tape_from_sources ANTI JOIN tape USING (loan_identifier)
