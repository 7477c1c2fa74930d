WITH transfers AS (
    SELECT last_day(pool_cut_off_date + 1) AS report_date, portfolio, tranches, opening_ecl,
        closing_ecl - opening_ecl AS change,
        CASE WHEN from_stage = 0 THEN 'entered' WHEN to_stage = 0 THEN 'exited'
             WHEN to_stage > from_stage THEN 'worsened' WHEN to_stage < from_stage THEN 'improved'
             ELSE 'stayed' END AS kind
    FROM stage_migration
), explained AS (
    SELECT report_date, portfolio,
        sum(if(kind = 'entered', tranches, 0))::BIGINT AS entered,
        sum(if(kind = 'exited', tranches, 0))::BIGINT AS exited,
        sum(if(kind = 'worsened', tranches, 0))::BIGINT AS worsened,
        sum(if(kind = 'improved', tranches, 0))::BIGINT AS improved,
        sum(if(kind = 'stayed', tranches, 0))::BIGINT AS stayed,
        sum(opening_ecl) AS opening_ecl,
        sum(if(kind = 'entered', change, 0)) AS entered_ecl,
        sum(if(kind = 'exited', change, 0)) AS exited_ecl,
        sum(if(kind = 'worsened', change, 0)) AS worsened_ecl,
        sum(if(kind = 'improved', change, 0)) AS improved_ecl,
        sum(if(kind = 'stayed', change, 0)) AS stayed_ecl
    FROM transfers
    GROUP BY ALL
)
SELECT report_date, portfolio, tranches, ead, ecl, ecl_on, coverage_pct, avg_lti, max_lti,
    explained.* EXCLUDE (report_date, portfolio)
FROM ecl_by_stage
JOIN loan_to_income USING (report_date, portfolio)
LEFT JOIN explained USING (report_date, portfolio)
WHERE stage_group = 'total'
