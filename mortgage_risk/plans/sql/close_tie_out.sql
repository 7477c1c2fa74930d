WITH tape AS (
    SELECT 'A' AS portfolio, pool_cut_off_date, loan_identifier,
        current_balance - coalesce(retained_amount, 0) AS net
    FROM ecb_tape_load
    UNION ALL
    SELECT 'B', pool_cut_off_date, loan_identifier, current_balance FROM esma_tape_load
), layers (place, portfolio, pool_cut_off_date, loan_identifier, loss) AS (
    SELECT 0, portfolio, pool_cut_off_date, loan_identifier, NULL FROM tape
    UNION ALL SELECT 1, portfolio, pool_cut_off_date, loan_identifier, NULL FROM scenario_risk
    UNION ALL SELECT 2, portfolio, pool_cut_off_date, loan_identifier, ecl FROM expected_credit_loss
    UNION ALL SELECT 3, portfolio, calc_date, loan_identifier, ecl_on FROM finance_feed
    UNION ALL SELECT 4, portfolio, calc_date, loan_identifier, ecl_on FROM regulatory_feed
), earlier AS (
    SELECT place + 1 AS place, portfolio, pool_cut_off_date, loan_identifier, TRUE AS came
    FROM layers
)
SELECT portfolio, pool_cut_off_date, ['risk', 'ecl', 'finance', 'regulatory'][place] AS layer,
    count(came) AS rows_in, count(went) AS rows_out, count(came) - count(went) AS dropped,
    coalesce(sum(net) FILTER (came AND went IS NULL), 0) AS dropped_balance,
    coalesce(sum(net) FILTER (came AND went), 0) AS carried_balance,
    if(place = 1, NULL, coalesce(sum(loss), 0)) AS provision, 0::BIGINT AS breaks
FROM (SELECT *, unnest([1, 2, 3, 4]) AS place FROM tape)
LEFT JOIN earlier USING (place, portfolio, pool_cut_off_date, loan_identifier)
LEFT JOIN (SELECT *, TRUE AS went FROM layers)
    USING (place, portfolio, pool_cut_off_date, loan_identifier)
GROUP BY portfolio, pool_cut_off_date, place
