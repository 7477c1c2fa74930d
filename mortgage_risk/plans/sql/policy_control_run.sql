WITH found (control, pool_cut_off_date, n) AS (
    SELECT 'valuation_report', pool_cut_off_date, 1 FROM valuation_report_control
    UNION ALL SELECT 'valuation_type', pool_cut_off_date, 1 FROM valuation_type_control
    UNION ALL SELECT 'interest_only', pool_cut_off_date, 1 FROM interest_only_control
    UNION ALL SELECT 'bridge_ltv', pool_cut_off_date, 1 FROM bridge_ltv_control
    UNION ALL SELECT 'consumer_share', pool_cut_off_date, 1 FROM consumer_share_control
    UNION ALL SELECT 'collateral_country', pool_cut_off_date, 1 FROM collateral_country_control
    UNION ALL SELECT 'negative_balance', pool_cut_off_date, 1 FROM negative_balance_control
    UNION ALL SELECT 'loss_on_sale', pool_cut_off_date, 1 FROM loss_on_sale_control
    UNION ALL SELECT 'first_valuation', pool_cut_off_date, breach::INT FROM first_valuation_control
    UNION ALL SELECT 'nationality', pool_cut_off_date, borrowers FROM nationality_control
), expected AS (
    SELECT *, unnest([
        'valuation_report', 'valuation_type', 'interest_only', 'bridge_ltv', 'consumer_share',
        'collateral_country', 'negative_balance', 'loss_on_sale', 'first_valuation', 'nationality'
    ]) AS control
    FROM (SELECT pool_cut_off_date, count(*) AS tape_rows FROM esma_tape_load GROUP BY ALL)
)
SELECT pool_cut_off_date, expected.control || '_control' AS control,
    coalesce(sum(n), 0)::BIGINT AS findings, tape_rows, findings = 0 AS passed
FROM expected LEFT JOIN found USING (control, pool_cut_off_date)
GROUP BY ALL
