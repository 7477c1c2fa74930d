SELECT
    loan_identifier, pool_cut_off_date, borrower_identifier,
    try_cast(regexp_extract(account_status, '^ *(-?\d{1,9})(\.0+)? *$', 1) AS INT)
        AS account_status,
    try_cast(regexp_extract(COLUMNS(['current_balance', 'arrears_balance']),
        '^ *(-?\d{1,15}(\.\d+)?) *$', 1) AS DOUBLE),
    count(DISTINCT pool_cut_off_date) OVER (PARTITION BY loan_identifier) AS months_seen
FROM ecb_accepted_rows
QUALIFY row_number() OVER (
    PARTITION BY loan_identifier ORDER BY pool_cut_off_date DESC, etl_row DESC) = 1
