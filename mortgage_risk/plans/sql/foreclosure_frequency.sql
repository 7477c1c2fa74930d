WITH factors AS (
    SELECT
        portfolio, pool_cut_off_date, loan_identifier, borrower_identifier, status, arrears_ratio,
        if(bridge, 0, b.value) AS base,
        if(bridge OR payment_type <> 6, 1, i.value) AS io,
        coalesce(j.value, if(portfolio = 'B', 1, NULL)) AS employment,
        CASE WHEN status IN (2, 3) AND mpd >= 3 AND arrears_ratio >= 0.95 THEN 1
             WHEN mpd > 4 AND arrears_balance > 5 THEN 0.55
             WHEN mpd > 4 AND arrears_balance < 5 THEN 0
             ELSE f.value END AS ff_floor,
        100 * greatest(base * io * employment, ff_floor)
            + if(energy_label IN ('A', 'B'), 0, 0.34) AS uncapped
    FROM active_exposures
    JOIN risk_bands USING (portfolio, pool_cut_off_date, loan_identifier)
    JOIN past_due_status USING (portfolio, pool_cut_off_date, loan_identifier)
    JOIN energy_labels USING (portfolio, pool_cut_off_date, loan_identifier)
    LEFT JOIN parameter_values b
      ON b.parameter_set = 'ff_baseline' AND b.key1 = ltv_band AND b.key2 = dti_class::VARCHAR
    LEFT JOIN parameter_values i
      ON i.parameter_set = 'io_adjustment' AND i.key1 = original_ltv_band AND i.key2 = term_band
    LEFT JOIN parameter_values j
      ON j.parameter_set = 'income_adjustment'
     AND j.key1 = coalesce(borrowers_employment_status, 10)::VARCHAR
    LEFT JOIN parameter_values f ON f.parameter_set = 'arrears_floor' AND f.key1 = mpd::VARCHAR
)
SELECT
    portfolio, pool_cut_off_date, loan_identifier, base, io, employment, ff_floor,
    if(portfolio = 'B', least(100, uncapped), uncapped) AS ff,
    CASE WHEN ff >= 100 THEN 100
         WHEN portfolio = 'A' AND status IN (2, 3) AND arrears_ratio > 1 THEN 100
         WHEN portfolio = 'B' AND borrower_identifier IN (
             SELECT key1 FROM model_parameters WHERE parameter_set = 'forced_default') THEN 100
         ELSE 100 * (1 - pow(1 - ff / 100, 0.1428571)) END AS annual_ff
FROM factors
