SELECT
    last_day(pool_cut_off_date + 1) AS report_date, portfolio, loan_identifier,
    pool_cut_off_date AS calc_date, e.borrower_identifier, date_of_loan_maturity AS maturity_date,
    stage, grade AS rating, round(mpd / 0.0329)::INT AS dpd,
    ead AS onbalance_ead, undrawn AS offbalance_ead, t.initial_pd / 100 AS initial_pd,
    e.pd / 100 AS pd, if(ead < 0, 0.05, e.lgd / 100) AS lgd, ecl AS ecl_on,
    e.pd / 100 * if(ead < 0, 0.05, e.lgd / 100) * undrawn AS ecl_off
FROM expected_credit_loss e
JOIN staging_triggers t USING (portfolio, pool_cut_off_date, loan_identifier)
