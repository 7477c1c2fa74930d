WITH arrivals AS (
    SELECT portfolio, pool_cut_off_date, pool_identifier, loan_identifier,
        min(etl_updated::DATE) FILTER (is_loan) AS loan_day,
        min(etl_updated::DATE) FILTER (NOT is_loan) AS collateral_day
    FROM (
        SELECT true AS is_loan, etl_source_file, etl_updated, loan_identifier FROM esma_loans
        UNION ALL
        SELECT false, etl_source_file, etl_updated, loan_identifier FROM esma_collateral
    ) JOIN esma_file_names USING (etl_source_file)
    WHERE loan_identifier <> '' AND loan_identifier NOT LIKE 'ND%'
    GROUP BY ALL
)
SELECT portfolio, pool_cut_off_date, pool_identifier,
    count(loan_day - collateral_day) AS matched,
    count(*) FILTER (collateral_day IS NULL) AS loan_only,
    count(*) FILTER (loan_day IS NULL) AS collateral_only,
    count(loan_day - collateral_day)
        FILTER (greatest(loan_day, collateral_day) - pool_cut_off_date > 14) AS matched_late
FROM arrivals
GROUP BY ALL
