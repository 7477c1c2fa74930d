SELECT *,
    mpd >= 2 AND arrears_balance > 0 AND pd < 100 AS arrears_trigger,
    lifetime_pd > 3 * initial_lifetime_pd AS lifetime_trigger,
    grade BETWEEN 15 AND 17 AS grade_trigger
FROM initial_recognition
JOIN active_exposures USING (portfolio, pool_cut_off_date, loan_identifier)
JOIN past_due_status USING (portfolio, pool_cut_off_date, loan_identifier)
JOIN (SELECT * EXCLUDE (pd) FROM scenario_risk)
    USING (portfolio, pool_cut_off_date, loan_identifier)
