WITH cohort AS (
    SELECT t.loan_identifier, energy_label,
        coalesce(bool_or(bucket = 'default'), false) AS defaulted,
        coalesce(bool_or(bucket IN ('1', '2', '3', '>3')), false) AS due
    FROM esma_tape_load t
    LEFT JOIN main_collateral_labels ON collateralindexnumber::VARCHAR = property_identifier
    LEFT JOIN arrears_list_b l
      ON l.loan_identifier = t.loan_identifier AND l.pool_cut_off_date > t.pool_cut_off_date
    WHERE t.pool_cut_off_date = '2025-05-31'
    GROUP BY ALL
)
SELECT energy_label, count(*) AS tranches, count(*) FILTER (due AND NOT defaulted) AS became_due,
    count(*) FILTER (defaulted) AS became_default,
    count(*) FILTER (due OR defaulted) AS ever_in_arrears
FROM cohort
GROUP BY ALL
