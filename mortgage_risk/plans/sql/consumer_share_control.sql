SELECT DISTINCT pool_cut_off_date, nr_lnng, bedr_vov, bedr_cnsmptf
FROM latest_collateral_links JOIN esma_tape_load ON loan_number = nr_lnng::VARCHAR
WHERE nr_lnng IN (SELECT loannumber FROM latest_applications WHERE purpose = 'Consumptive')
  AND bedr_cnsmptf > 0 AND bedr_cnsmptf > 0.5 * bedr_vov::DECIMAL(30, 2)
