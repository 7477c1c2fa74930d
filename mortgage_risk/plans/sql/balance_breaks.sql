WITH pairs AS (
    SELECT nr_lnng, nr_lnngdl, loan_identifier,
        coalesce(bedr_hfdsm_lnngdl, 0)::DECIMAL(18, 2) AS source_balance,
        round(coalesce(original_balance, 0)::DECIMAL(30, 8), 2)::DECIMAL(18, 2) AS tape_balance,
        (source_balance - tape_balance)::DECIMAL(18, 2) AS difference
    FROM tape_from_sources JOIN esma_tape_load USING (loan_identifier)
    WHERE pool_cut_off_date = '2026-08-31'
)
SELECT row_number() OVER (ORDER BY abs(difference) DESC, nr_lnng, nr_lnngdl) AS position,
    * EXCLUDE (nr_lnng, nr_lnngdl)
FROM pairs
WHERE abs(difference) >= 1
