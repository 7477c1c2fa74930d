WITH measured AS (
    SELECT *, current_loan_to_value AS ltv, original_loan_to_value AS oltv,
        datediff('month', pool_cut_off_date, interest_revision_date_1)::INT AS months
    FROM active_exposures JOIN affordability USING (portfolio, pool_cut_off_date, loan_identifier)
)
SELECT
    portfolio, pool_cut_off_date, loan_identifier,
    CASE WHEN ltv < 40 THEN '<40' WHEN ltv < 50 THEN '40-50' WHEN ltv < 60 THEN '50-60'
         WHEN ltv >= 110 THEN '>=110'
         ELSE (floor(ltv / 5) * 5)::INT || '-' || (floor(ltv / 5) * 5 + 5)::INT END AS ltv_band,
    CASE WHEN oltv < 50 THEN '<50' WHEN oltv >= 90 THEN '>=90'
         ELSE (floor(oltv / 10) * 10)::INT || '-' || (floor(oltv / 10) * 10 + 10)::INT
    END AS original_ltv_band,
    CASE WHEN remaining_term < 5 THEN '<5' WHEN remaining_term >= 25 THEN '>=25'
         ELSE (remaining_term // 5 * 5) || '-' || (remaining_term // 5 * 5 + 5) END AS term_band,
    1 + (ltv >= 65)::INT + (ltv >= 85)::INT + (ltv >= 95)::INT AS ltv_class,
    CASE WHEN loan_term IS NULL THEN NULL WHEN bridge THEN 0 WHEN dti < 20 THEN 1
         WHEN dti < 30 THEN 2 WHEN dti < 40 THEN 3 WHEN dti < 50 THEN 4 ELSE 5 END AS dti_class,
    months AS months_to_revision,
    1 + (months >= 96)::INT + (months >= 144)::INT + (months >= 204)::INT + (months >= 300)::INT
        AS reset_class
FROM measured
