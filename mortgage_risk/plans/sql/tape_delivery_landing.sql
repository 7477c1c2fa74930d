WITH delivered AS (
    SELECT 'ecb_tape' AS source_table, etl_row, etl_updated, 'A' AS book,
        if(pool_cut_off_date = last_day(pool_cut_off_date), pool_cut_off_date, NULL) AS month_end
    FROM ecb_dated_rows
    UNION
    SELECT 'esma_loans', etl_row, etl_updated, portfolio, pool_cut_off_date
    FROM esma_loans LEFT JOIN esma_file_names USING (etl_source_file)
    UNION
    SELECT 'esma_collateral', etl_row, etl_updated, portfolio, pool_cut_off_date
    FROM esma_collateral LEFT JOIN esma_file_names USING (etl_source_file)
)
SELECT source_table, if(month_end IS NULL, NULL, book) AS portfolio, month_end AS pool_cut_off_date,
    count(*) AS row_count, count(*) FILTER (etl_updated::DATE - month_end > 14) AS late_rows,
    max(etl_row) AS last_row, min(etl_updated) AS first_arrival, max(etl_updated) AS last_arrival
FROM delivered
GROUP BY ALL
