WITH classed AS (
    SELECT *,
        CASE WHEN segment = 'NHG' THEN 0
             WHEN current_loan_to_value < 100
             THEN greatest(1, floor(current_loan_to_value / 10) - 4)
             ELSE 6 END::INT AS risk_class
    FROM reported_exposures
)
SELECT report_date, portfolio, risk_class,
    ['NHG', 'ltv<60', 'ltv<70', 'ltv<80', 'ltv<90', 'ltv<100', 'ltv>=100'][risk_class + 1]
        AS description,
    sum(ead) / 1000 AS exposure_k, sum(if(bridge, ead, 0)) / 1000 AS bridge_k,
    sum(offbalance_ead) / 1000 AS off_balance_k
FROM classed
GROUP BY ALL
