SELECT nr_lnng, nr_lnngdl, nr_pool, bedr_hfdsm_lnngdl, bedr_schldrst_lnngdl, perc_akternte,
    vlgnr_ondrpnd, bedr_vov, kd_dept_oms, bedr_dept
FROM (SELECT *, unnest(pools, max_depth := 2) FROM latest_tranches)
LEFT JOIN (SELECT nr_lnng, nr_lnngdl, unnest(rates, max_depth := 2) FROM latest_tranches)
    USING (nr_lnng, nr_lnngdl)
LEFT JOIN (SELECT nr_lnng, unnest(collaterals, max_depth := 2) FROM latest_loans) USING (nr_lnng)
LEFT JOIN (SELECT nr_lnng, unnest(deposits, max_depth := 2) FROM latest_loans) USING (nr_lnng)
WHERE nr_pool IN (471, 472)
