SELECT
    portfolio, pool_cut_off_date, loan_identifier, borrower_identifier,
    CASE WHEN pd = 100 THEN 3 WHEN arrears_trigger OR lifetime_trigger OR grade_trigger THEN 2
         ELSE 1 END AS own_stage,
    max(own_stage) OVER (PARTITION BY portfolio, pool_cut_off_date, borrower_identifier) AS stage
FROM staging_triggers
WHERE rate IS NOT NULL
