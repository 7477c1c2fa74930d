WITH parts AS (
    SELECT loannumber, applicationindexnumber, unnest(tranches, max_depth := 2)
    FROM latest_applications
), credits AS (
    SELECT loannumber, applicationindexnumber,
        sum(coalesce(try_cast(regexp_extract(
            regexp_replace(replace(creditamount, ',', '.'), '[^0-9.]', '', 'g'),
            '^\d{1,15}(\.\d+)?$') AS DOUBLE), 0)) AS credit
    FROM parts
    WHERE lower(trim(origin, ' ')) IS DISTINCT FROM 'existing'
      AND try_cast(regexp_extract(startdateloanpart, '^ *(2\d{3}-\d\d-\d\d) *$', 1) AS DATE)
          >= '2026-07-01'
    GROUP BY ALL
), states AS (
    SELECT *,
        try_cast(regexp_extract(changedate, '^ *((19|2\d)\d\d-\d\d-\d\d) *$', 1) AS DATE)
            AS status_date
    FROM (
        SELECT loannumber, applicationindexnumber, unnest(statuses, max_depth := 2),
            generate_subscripts(statuses, 1) AS n
        FROM latest_applications)
    WHERE status_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY loannumber, applicationindexnumber
        ORDER BY status_date DESC, number DESC NULLS LAST, n) = 1
), booked AS (
    SELECT loan_identifier, borrower_identifier,
        current_balance + coalesce(retained_amount, 0) AS booked_balance,
        sum(booked_balance) OVER (PARTITION BY borrower_identifier) AS borrower_total
    FROM esma_tape_load
    WHERE pool_cut_off_date = (SELECT max(pool_cut_off_date) FROM esma_tape_load)
), dated AS (
    SELECT * REPLACE (
        try_cast(regexp_extract(applicationdate, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE)
            AS applicationdate)
    FROM latest_applications
)
SELECT loannumber, applicationindexnumber, applicationdate,
    coalesce(nullif(trim(applicationtype, ' '), ''), 'Unknown') AS application_type, credit,
    internal AS status, status_date, borrower_identifier, booked_balance, borrower_total
FROM dated
JOIN credits USING (loannumber, applicationindexnumber)
LEFT JOIN states USING (loannumber, applicationindexnumber)
LEFT JOIN booked ON loan_identifier = concat(loannumber, '10', applicationindexnumber)
WHERE applicationdate BETWEEN '2026-07-01' AND '2026-09-23'
