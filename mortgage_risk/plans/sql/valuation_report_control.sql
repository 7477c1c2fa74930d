WITH judged AS (
    SELECT collateralindexnumber::VARCHAR AS property_identifier,
        CASE isavailablevaluationreport
            WHEN 'Y' THEN NULL
            WHEN 'DesktopTaxation' THEN NULL
            WHEN 'N' THEN if(
                constructionplan IS NULL AND constructionsite IS NULL AND buildtype IS NULL,
                'no_construction_data', NULL)
            WHEN 'WOZ Beschikking' THEN if(
                loannumber IN (SELECT nr_lnng FROM bo_loans), NULL, 'unknown_loan')
            ELSE 'invalid_code' END AS finding
    FROM latest_collateral
)
SELECT DISTINCT pool_cut_off_date, loan_identifier, finding, property_identifier
FROM esma_tape_load JOIN judged USING (property_identifier)
WHERE finding IS NOT NULL
