WITH names AS (
    SELECT etl_source_file, regexp_matches(etl_source_file, '^\d{6}') AS is_a
    FROM (SELECT etl_source_file FROM esma_loans UNION SELECT etl_source_file FROM esma_collateral)
), parts AS (
    SELECT
        etl_source_file,
        if(is_a, 'A', 'B') AS portfolio,
        if(is_a, etl_source_file[18:20], etl_source_file[38:40]) AS pool_identifier,
        if(is_a, etl_source_file[1:4] || '_' || etl_source_file[5:6], etl_source_file[42:48]) AS ym
    FROM names
)
SELECT * EXCLUDE (ym), last_day(try_strptime(ym, '%Y_%m')) AS pool_cut_off_date
FROM parts
WHERE regexp_full_match(ym, '(19|2\d)\d\d_(0[1-9]|1[0-2])')
