SELECT
    portfolio, pool_cut_off_date, loan_identifier,
    (CASE WHEN property_type IN (1, 3, 5, 6, 7) THEN 'GFDCBBA' WHEN property_type = 2 THEN 'GEFCBBA'
          WHEN property_type = 4 THEN 'FECCBAA' ELSE 'AAACBAA' END)[
        1 + len([y FOR y IN [1945, 1964, 1974, 1991, 1999, 2005] IF construction_year > y])]
        AS energy_label,
    true AS imputed
FROM active_exposures JOIN ecb_tape_load USING (pool_cut_off_date, loan_identifier)
WHERE portfolio = 'A'
UNION ALL
SELECT portfolio, pool_cut_off_date, loan_identifier, energy_label, coalesce(imputed, false)
FROM active_exposures
LEFT JOIN (
    FROM main_collateral_labels
    QUALIFY row_number() OVER (
        PARTITION BY loannumber ORDER BY applicationindexnumber DESC, collateralindexnumber) = 1
) ON loannumber::VARCHAR = left(loan_identifier, 7)
WHERE portfolio = 'B'
