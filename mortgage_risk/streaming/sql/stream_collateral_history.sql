WITH starts AS (
    FROM (SELECT DISTINCT * FROM mo_collateral)
    WINDOW loads AS (
        PARTITION BY loannumber, applicationindexnumber, collateralindexnumber ORDER BY etl_updated)
    QUALIFY row_number() OVER loads = 1 OR marketvalue IS DISTINCT FROM lag(marketvalue) OVER loads
)
SELECT loannumber, applicationindexnumber, collateralindexnumber,
    (row_number() OVER versions)::INT AS version, marketvalue,
    etl_updated AS valid_from, lead(etl_updated) OVER versions AS valid_to
FROM starts
WINDOW versions AS (
    PARTITION BY loannumber, applicationindexnumber, collateralindexnumber ORDER BY etl_updated)
