WITH assembled AS (
    SELECT portfolio, pool_cut_off_date, loan_identifier,
        try_cast(regexp_extract(COLUMNS(['current_balance', 'deposit_amount']),
            '^ *(-?\d{1,15}(\.\d+)?) *$', 1) AS DOUBLE)
    FROM esma_assemble
), layers (layer, portfolio, pool_cut_off_date, loan_identifier, net, undrawn, loss) AS (
    SELECT 'assembled', portfolio, pool_cut_off_date, loan_identifier,
        current_balance - coalesce(deposit_amount, 0), deposit_amount, NULL
    FROM assembled
    UNION ALL
    SELECT 'tape', 'A', pool_cut_off_date, loan_identifier,
        current_balance - coalesce(retained_amount, 0), retained_amount, NULL
    FROM ecb_tape_load
    UNION ALL
    SELECT 'tape', 'B', pool_cut_off_date, loan_identifier, current_balance, retained_amount, NULL
    FROM esma_tape_load
    UNION ALL
    SELECT 'exposures', portfolio, pool_cut_off_date, loan_identifier, balance, undrawn, NULL
    FROM active_exposures
    UNION ALL
    SELECT 'feed', portfolio, calc_date, loan_identifier, onbalance_ead, offbalance_ead,
        coalesce(ecl, 0)
    FROM regulatory_feed
)
SELECT layer, portfolio, pool_cut_off_date, count(*) AS row_count,
    count(DISTINCT loan_identifier) AS tranches, coalesce(sum(net), 0) AS net_balance,
    coalesce(sum(undrawn), 0) AS deposit, sum(loss) AS ecl
FROM layers
GROUP BY ALL
