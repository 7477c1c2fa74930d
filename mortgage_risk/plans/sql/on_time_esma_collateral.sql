SELECT delivered.*
FROM esma_collateral delivered JOIN esma_file_names USING (etl_source_file)
WHERE etl_updated::DATE - pool_cut_off_date <= 14
