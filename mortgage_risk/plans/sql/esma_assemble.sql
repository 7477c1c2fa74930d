WITH loans AS (
    SELECT * EXCLUDE (etl_row, etl_updated, etl_source_file)
    FROM esma_loans JOIN esma_file_names USING (etl_source_file)
    WHERE loan_identifier <> '' AND loan_identifier NOT LIKE 'ND%'
      AND borrower_identifier <> '' AND borrower_identifier NOT LIKE 'ND%'
    QUALIFY row_number() OVER (
        PARTITION BY portfolio, pool_cut_off_date, loan_identifier ORDER BY etl_row DESC) = 1
), properties AS (
    SELECT * EXCLUDE (etl_row, etl_updated, etl_source_file)
    FROM esma_collateral JOIN esma_file_names USING (etl_source_file)
    WHERE property_identifier <> '' AND property_identifier NOT LIKE 'ND%'
    QUALIFY row_number() OVER (
        PARTITION BY
            portfolio, pool_cut_off_date, pool_identifier, loan_identifier, property_identifier
        ORDER BY etl_row DESC) = 1
)
SELECT
    portfolio, pool_cut_off_date, loan_identifier, property_identifier, pool_identifier,
    * EXCLUDE (portfolio, pool_cut_off_date, loan_identifier, property_identifier, pool_identifier)
FROM loans JOIN properties USING (portfolio, pool_cut_off_date, pool_identifier, loan_identifier)
