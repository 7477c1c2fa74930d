WITH texts AS (
    SELECT base_name, file_path, line_no, field['loannumber'] AS loannumber,
        try_cast(regexp_extract(field['loanpartnumber'], '^(-?\d{1,9})(\.0+)?$', 1) AS INT)
            AS loanpartnumber,
        try_cast(regexp_extract(field['cut_off_date'], '^(19|2\d)\d\d-\d\d-\d\d$') AS DATE)
            AS cut_off_date,
        [try_cast(regexp_extract(replace(field[name], ',', '.'), '^-?\d{1,15}(\.\d+)?$') AS DOUBLE)
         FOR name IN [
             'balance', 'construction_deposit', 'sustainability_deposit', 'arrears_amount']
        ] AS amounts
    FROM extract_records
    WHERE loannumber IS NOT NULL AND cut_off_date IS NOT NULL
), parts AS (
    FROM texts
    WHERE base_name = 'pooldownload_lp' AND loanpartnumber IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY loannumber, loanpartnumber, cut_off_date
        ORDER BY file_path DESC, line_no DESC) = 1
), loans AS (
    FROM texts
    WHERE base_name = 'pooldownload_ln'
    QUALIFY row_number() OVER (
        PARTITION BY loannumber, cut_off_date ORDER BY file_path DESC, line_no DESC) = 1
)
SELECT
    loannumber, p.loanpartnumber, cut_off_date,
    (row_number() OVER (PARTITION BY loannumber ORDER BY p.loanpartnumber))::INT AS tranche_rank,
    p.amounts[1] AS balance,
    if(tranche_rank = 1, coalesce(l.amounts[2], 0), 0) AS construction_deposit,
    if(tranche_rank = 1, coalesce(l.amounts[3], 0), 0) AS sustainability_deposit,
    l.amounts[4] AS arrears_amount
FROM parts p LEFT JOIN loans l USING (loannumber, cut_off_date)
WHERE cut_off_date = (SELECT last_day(max(cut_off_date) - INTERVAL 1 MONTH) FROM parts)
