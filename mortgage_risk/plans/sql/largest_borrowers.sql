WITH borrowers AS (
    SELECT portfolio, pool_cut_off_date, borrower_identifier, count(*) AS tranches,
        sum(round(balance::DECIMAL(30, 8), 2)) AS owed
    FROM active_exposures
    GROUP BY ALL
)
SELECT portfolio, pool_cut_off_date,
    (row_number() OVER (book ORDER BY owed DESC, borrower_identifier))::INT AS position,
    borrower_identifier, tranches, owed::DOUBLE AS balance,
    100 * owed / nullif(sum(owed) OVER book, 0) AS share_pct
FROM borrowers
WINDOW book AS (PARTITION BY portfolio, pool_cut_off_date)
QUALIFY position <= 10
