WITH tranche AS (
    SELECT DISTINCT * FROM bo_tranches
    WHERE etl_updated::DATE = '2026-08-31' QUALIFY etl_updated = max(etl_updated) OVER ()
), loan AS (
    SELECT DISTINCT *, list_max([c.vlgnr_ondrpnd FOR c IN collaterals]) AS top_property
    FROM bo_loans
    WHERE etl_updated::DATE = '2026-08-31' QUALIFY etl_updated = max(etl_updated) OVER ()
), application AS (
    SELECT DISTINCT * FROM mo_applications
    WHERE etl_updated::DATE = '2026-08-31' QUALIFY etl_updated = max(etl_updated) OVER ()
), first_rate AS (
    FROM (
        SELECT nr_lnng, nr_lnngdl, unnest(rates, max_depth := 2), generate_subscripts(rates, 1) AS n
        FROM tranche)
    QUALIFY row_number() OVER (
        PARTITION BY nr_lnng, nr_lnngdl ORDER BY dtm_ing_akternte NULLS LAST, n) = 1
)
SELECT
    nr_lnng, nr_lnngdl, concat(nr_lnng, nr_lnngdl) AS loan_identifier, nr_klnt,
    top_property AS vlgnr_ondrpnd,
    list_max([p.nr_pool FOR p IN pools IF p.per_bkng_eind_pool IS NULL]) AS nr_pool,
    lptd_lnngdl, aantl_mnd_rntevst,
    list_max([a.wrde_aantl_mnd_achtr FOR a IN arrears]) AS wrde_aantl_mnd_achtr,
    dtm_ing_lnngdl, dtm_eind_lnngdl, dtm_rnte_herzn, kd_aflswze_oms, kd_gar, one.isemployee,
    list_max([nullif(regexp_extract(k, '\d{4}[A-Za-z]{2}'), '') FOR k IN two.searchkeys])
        AS postcode,
    bedr_hfdsm_lnngdl,
    list_max([s.bedr_trmn FOR s IN schedules IF year(s.dtm_eind_trmn) >= 2050]) AS bedr_trmn,
    perc_akternte,
    list_max([a.sldo_achtrstnd FOR a IN arrears]) AS sldo_achtrstnd,
    list_sum([d.bedr_dept FOR d IN deposits])::DECIMAL(18, 2) AS bedr_dept,
    list_max([c.bedr_vov FOR c IN collaterals IF c.vlgnr_ondrpnd = top_property]) AS bedr_vov,
    one.loantomarketvalue, list_max(one.testincomes) AS income, two.appliedmarketvalue_total,
    list_max([
        p.remainingdebtamount_cal FOR p IN two.tranches
        IF p.originalloanpartnumber = nr_lnngdl AND p.origin <> 'Deactivated']) AS balance,
    balance::DOUBLE / nullif(income, 0) AS dti,
    100 * balance::DOUBLE / nullif(two.appliedmarketvalue_total, 0) AS ltv
FROM tranche
LEFT JOIN first_rate USING (nr_lnng, nr_lnngdl)
LEFT JOIN loan USING (nr_lnng)
LEFT JOIN application one ON one.loannumber = nr_lnng AND one.applicationindexnumber = 1
LEFT JOIN application two ON two.loannumber = nr_lnng AND two.applicationindexnumber = 2
