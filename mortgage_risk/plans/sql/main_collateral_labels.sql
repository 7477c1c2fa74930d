SELECT
    loannumber, applicationindexnumber, collateralindexnumber,
    CASE WHEN energylabel ILIKE '%gel%' THEN 'G'
         WHEN energylabel ILIKE '%a%' THEN 'A'
         WHEN energylabel IS NOT NULL THEN energylabel
         ELSE if(typeofrealestate ILIKE '%house%', 'GFDCBBA', 'GEFCBBA')[
             1 + len([y FOR y IN [1945, 1964, 1974, 1991, 1999, 2005] IF constructionyear > y])]
    END AS energy_label,
    energylabel IS NULL AS imputed
FROM latest_collateral
WHERE ismaincollateral = 'T'
