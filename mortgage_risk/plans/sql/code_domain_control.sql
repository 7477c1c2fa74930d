WITH codes AS (
    SELECT DISTINCT 'ecb_tape' AS source_table, etl_row, 'purpose' AS field, purpose AS code
    FROM ecb_tape
    UNION
    SELECT 'esma_loans', etl_row, field, code
    FROM esma_loans UNPIVOT INCLUDE NULLS (code FOR field IN (
        borrowers_employment_status, purpose, payment_type, principal_payment_frequency,
        interest_rate_type, account_status))
    UNION
    SELECT 'esma_collateral', etl_row, field, code
    FROM esma_collateral UNPIVOT INCLUDE NULLS (code FOR field IN (
        occupancy_type, property_type, original_valuation_type, current_valuation_type,
        type_of_guarantee_provider))
)
SELECT source_table, field, code, count(*) AS occurrences,
    coalesce(if(source_table = 'ecb_tape', regexp_full_match(code, '[1-9]|1[0-7]|ND|ND,[1-6]'),
        code LIKE 'ND%' OR value IS NOT NULL), false) AS allowed
FROM codes
LEFT JOIN parameter_values ON parameter_set = 'esma_code' AND key1 = field AND key2 = code
GROUP BY ALL
