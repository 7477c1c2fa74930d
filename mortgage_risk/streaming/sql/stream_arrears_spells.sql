WITH months AS (
    SELECT loan_identifier, pool_cut_off_date AS m,
        try_cast(regexp_extract(arrears_balance, '^ *(-?\d{1,15}(\.\d+)?) *$', 1) AS DOUBLE)
            AS owed,
        max(pool_cut_off_date) OVER (PARTITION BY loan_identifier) AS newest
    FROM esma_loans JOIN esma_file_names USING (etl_source_file)
    WHERE portfolio = 'B' AND loan_identifier <> '' AND loan_identifier NOT LIKE 'ND%'
    QUALIFY row_number() OVER (PARTITION BY loan_identifier, m ORDER BY etl_row DESC) = 1
), behind AS (
    SELECT *, datediff('month', m, newest)
        + row_number() OVER (PARTITION BY loan_identifier ORDER BY m) AS spell
    FROM months
    WHERE owed >= 5
)
SELECT loan_identifier, min(m) AS first_month, max(m) AS last_month, count(*)::INT AS months,
    max(owed) AS peak_arrears, max(m) = newest AS ongoing
FROM behind
GROUP BY loan_identifier, newest, spell
HAVING count(*) >= 2
