WITH located AS (
    SELECT *,
        list_position([lower(h) LIKE '%nr\_pers%' ESCAPE '\' FOR h IN headers], true) AS person,
        list_position([lower(h) LIKE '%provided%' FOR h IN headers], true) AS flag,
        regexp_extract(lower(sheet_name),
            '(january|february|march|april|may|june|july|august|september|october|november'
            || '|december)[ \t\n\r\f\v]+(\d\d)', ['name', 'yy']) AS named
    FROM insurance_sheets
)
SELECT
    row_id, sheet_name,
    last_day(try_strptime(named.name || ' 20' || named.yy, '%B %Y')) AS as_of_date,
    replace(regexp_replace(cells[person], '\.0$', ''), '.', '') AS nr_pers,
    cells[flag] AS provided
FROM located
WHERE person IS NOT NULL AND flag IS NOT NULL
