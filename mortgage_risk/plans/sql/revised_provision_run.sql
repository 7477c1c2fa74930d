WITH history AS (
    SELECT report_date, portfolio, loan_identifier, calc_date, borrower_identifier, stage,
        if(report_date > '2026-07-31', 'Unavailable', NULL) AS stage_reason,
        pd, ead, ecl_on, ecl_off, ecl
    FROM regulatory_feed
    WHERE report_date <= '2026-07-31' OR portfolio = 'A'
    UNION ALL
    SELECT last_day(pool_cut_off_date + 1), portfolio, loan_identifier, pool_cut_off_date,
        s.borrower_identifier, stage, stage_reason,
        if(stage = 3, 1, pd / 100) AS p, balance + undrawn,
        if(stage = 2, lifetime_loss, p * lgd_weighted / 100 * balance) AS ecl_on,
        p * if(balance < 0, 0.05, lgd_weighted / 100) * undrawn AS ecl_off,
        ecl_on + coalesce(ecl_off, 0)
    FROM staging_triggers
    JOIN lifetime_losses USING (portfolio, pool_cut_off_date, loan_identifier)
    JOIN ifrs9_staging_revised s USING (pool_cut_off_date, loan_identifier)
    WHERE portfolio = 'B' AND pool_cut_off_date >= '2026-07-31'
)
SELECT h.* EXCLUDE (pd, ead, ecl_on, ecl_off, ecl), forbearance_flag, pd, ead, ecl_on, ecl_off, ecl
FROM history h LEFT JOIN forbearance_register_merge f
  ON report_date > '2026-07-31' AND f.pool_cut_off_date = calc_date
 AND f.loan_identifier = h.loan_identifier AND f.borrower_identifier = h.borrower_identifier
