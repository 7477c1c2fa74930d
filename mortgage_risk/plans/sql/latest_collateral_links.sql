SELECT nr_lnng, bedr_cnsmptf, unnest(collaterals, max_depth := 2) FROM latest_loans
