WITH top_property AS (
    FROM latest_collateral
    WHERE marketvalue IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY loannumber
        ORDER BY marketvalue DESC, applicationindexnumber DESC, collateralindexnumber) = 1
), credits AS (
    SELECT loannumber, max(try_cast(regexp_extract(
        replace(part.creditamount, ',', '.'), '^ *(-?\d{1,15}(\.\d+)?) *$', 1) AS DECIMAL(30, 12)))
        AS largest
    FROM (SELECT loannumber, unnest(tranches) AS part FROM latest_applications)
    GROUP BY ALL
)
SELECT pool_cut_off_date, loan_identifier, borrower_identifier, largest::DOUBLE AS credit,
    marketvalue
FROM top_property
JOIN credits USING (loannumber)
JOIN esma_tape_load ON loan_number = loannumber::VARCHAR
WHERE collateralstatus = 'BridgingCollateral' AND largest > 0.98 * marketvalue::DECIMAL(30, 2)
