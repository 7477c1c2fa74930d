SELECT nr_lnng, nr_lnngdl, bedr_hfdsm_lnngdl, notification_id, dtm_start, dtm_end, bkr_code_1
FROM latest_tranches
LEFT JOIN (SELECT nr_lnng, unnest(notices, max_depth := 2) FROM latest_loans) USING (nr_lnng)
