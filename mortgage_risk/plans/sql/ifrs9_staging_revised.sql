WITH judged AS (
    SELECT pool_cut_off_date, loan_identifier, borrower_identifier,
        CASE WHEN pd = 100 OR account_status = 3 THEN (3, 'PD 1 or account arrear')
             WHEN forbearance_flag = 'Default' THEN (3, 'Forbearance - Non-performing')
             WHEN forbearance_flag IN ('Performing', 'Probation')
             THEN (2, 'Forbearance - Performing')
             WHEN uninsured THEN (2, 'Insurance not provided')
             WHEN arrears_trigger AND number_months_in_arrears >= 2
             THEN (2, 'PD change 200% (Arrears >= 2 months)')
             WHEN arrears_trigger THEN (2, 'PD change 200% (Methodological change)')
             WHEN lifetime_trigger THEN (2, 'Lifetime PD 3 times initial')
             WHEN grade_trigger THEN (2, 'High Rating class')
             ELSE (1, 'Stage 1') END AS own
    FROM staging_triggers JOIN register_flags_asof USING (pool_cut_off_date, loan_identifier)
    WHERE portfolio = 'B'
)
SELECT * EXCLUDE (own), own[1] AS own_stage, own[2] AS own_reason,
    first_value(own[1]) OVER worst AS stage, first_value(own[2]) OVER worst AS stage_reason
FROM judged
WINDOW worst AS (PARTITION BY pool_cut_off_date, borrower_identifier ORDER BY own[1] DESC, own[2])
