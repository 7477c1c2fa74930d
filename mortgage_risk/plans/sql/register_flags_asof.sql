WITH checks AS (
    FROM insurance_register_load
    QUALIFY row_id = max(row_id) OVER (PARTITION BY nr_pers, as_of_date)
)
SELECT
    t.pool_cut_off_date, t.loan_identifier, as_of_date AS insurance_date, provided,
    coalesce(provided <> 'Yes', false) AS uninsured,
    f.pool_cut_off_date AS forbearance_month, forbearance_flag
FROM esma_tape_load t
ASOF LEFT JOIN checks
  ON nr_pers = t.borrower_identifier
 AND (t.pool_cut_off_date - INTERVAL 1 MONTH)::DATE >= as_of_date
ASOF LEFT JOIN forbearance_register_merge f
  ON f.loan_identifier = t.loan_identifier AND t.pool_cut_off_date >= f.pool_cut_off_date
