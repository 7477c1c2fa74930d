WITH pairs AS (
    SELECT *, [
        abs(coalesce(pair[1], 0)::DECIMAL(30, 8) - coalesce(pair[2], 0)::DECIMAL(30, 8))
        FOR pair IN [
            [perc_akternte, current_interest_rate],
            [income, coalesce(primary_income, 0) + coalesce(secondary_income, 0)],
            [bedr_hfdsm_lnngdl, original_balance], [balance, current_balance],
            [bedr_dept, retained_amount], [sldo_achtrstnd, arrears_balance],
            [wrde_aantl_mnd_achtr, number_months_in_arrears], [bedr_vov, valuation_amount],
            [appliedmarketvalue_total, current_valuation_amount]]] AS gap
    FROM tape_from_sources JOIN esma_tape_load USING (loan_identifier)
    WHERE pool_cut_off_date = '2026-08-31'
), counted AS (
    SELECT count(*) AS compared,
        count(*) FILTER (p.nr_klnt::VARCHAR = borrower_identifier) AS nr_klnt,
        count(*) FILTER (p.vlgnr_ondrpnd::VARCHAR = property_identifier) AS vlgnr_ondrpnd,
        count(*) FILTER (p.dtm_ing_lnngdl = loan_origination_date) AS dtm_ing_lnngdl,
        count(*) FILTER (p.dtm_eind_lnngdl = date_of_loan_maturity) AS dtm_eind_lnngdl,
        count(*) FILTER (p.lptd_lnngdl = loan_term) AS lptd_lnngdl,
        count(*) FILTER (last_day(p.dtm_rnte_herzn) = last_day(interest_revision_date_1))
            AS dtm_rnte_herzn,
        count(*) FILTER (gap[1] < 0.01) AS perc_akternte,
        count(*) FILTER (gap[2] < 1) AS income,
        count(*) FILTER (gap[3] < 1) AS bedr_hfdsm_lnngdl,
        count(*) FILTER (gap[4] < 1) AS balance,
        count(*) FILTER (gap[5] < 1) AS bedr_dept,
        count(*) FILTER (gap[6] < 1) AS sldo_achtrstnd,
        count(*) FILTER (gap[7] < 1) AS wrde_aantl_mnd_achtr,
        count(*) FILTER (gap[8] < 1) AS bedr_vov,
        count(*) FILTER (gap[9] < 1) AS appliedmarketvalue_total
    FROM pairs p
)
SELECT field, compared, matches, compared - matches AS mismatches
FROM counted UNPIVOT (matches FOR field IN (COLUMNS(* EXCLUDE (compared))))
