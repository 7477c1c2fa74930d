SELECT
    pool_cut_off_date, loan_identifier, n.borrower_identifier IS NOT NULL AS in_new,
    o.borrowers_employment_status AS old_employment,
    n.borrowers_employment_status AS new_employment,
    o.primary_income AS old_primary_income, n.primary_income AS new_primary_income,
    o.secondary_income AS old_secondary_income, n.secondary_income AS new_secondary_income,
    o.debt_to_income AS old_debt_to_income, n.debt_to_income AS new_debt_to_income,
    o.loan_origination_date AS old_origination, n.loan_origination_date AS new_origination,
    if(in_new,
       (old_employment IS DISTINCT FROM new_employment)::INT
       + (old_primary_income IS DISTINCT FROM new_primary_income)::INT
       + (old_secondary_income IS DISTINCT FROM new_secondary_income)::INT
       + (old_debt_to_income IS DISTINCT FROM new_debt_to_income)::INT
       + (last_day(old_origination) IS DISTINCT FROM last_day(new_origination))::INT,
       NULL) AS differences
FROM ecb_tape_load o LEFT JOIN esma_migration_load n USING (pool_cut_off_date, loan_identifier)
WHERE pool_cut_off_date IN (SELECT pool_cut_off_date FROM esma_migration_load)
