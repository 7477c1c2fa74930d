FROM (
    SELECT pool_cut_off_date, loan_identifier, borrower_identifier, loan_term,
        coalesce(loan_term <= 30, false) AS by_term,
        loan_identifier IN (
            SELECT concat(nr_lnng, nr_lnngdl) FROM latest_tranches WHERE aantl_mnd_rntevst = 30
        ) AS by_fixed_period
    FROM esma_tape_load
)
WHERE by_term OR by_fixed_period
