WITH loan AS (
    SELECT DISTINCT nr_lnng, arrears FROM bo_loans
    WHERE etl_updated::DATE = '2026-08-31' QUALIFY etl_updated = max(etl_updated) OVER ()
), application AS (
    SELECT DISTINCT loannumber, applicationindexnumber, tranches FROM mo_applications
    WHERE etl_updated::DATE = '2026-08-31' QUALIFY etl_updated = max(etl_updated) OVER ()
), tape AS (FROM esma_tape_load WHERE pool_cut_off_date = '2026-08-31')
SELECT
    own.nr_lnng, own.nr_lnngdl, own.loan_identifier,
    list_max([a.per_bkng_ing_achtrstnd FOR a IN arrears]) AS last_arrears_date,
    list_max([a.kd_catgor_debtr_oms FOR a IN arrears]) AS arrears_category,
    list_max([
        p.purpose FOR p IN tranches
        IF p.originalloanpartnumber = nr_lnngdl AND p.origin <> 'Deactivated']) AS purpose,
    tape.loan_identifier IS NOT NULL AS on_tape,
    tape.account_status AS tape_status, tape.purpose AS tape_purpose
FROM tape_from_sources own
LEFT JOIN loan ON loan.nr_lnng = own.nr_lnng
LEFT JOIN application ON loannumber = own.nr_lnng AND applicationindexnumber = 2
LEFT JOIN tape ON tape.loan_identifier = own.loan_identifier
