WITH RECURSIVE open_months AS MATERIALIZED (
    SELECT pool_cut_off_date, loan_identifier, coalesce(bucket, 'performing') AS state
    FROM esma_tape_load t LEFT JOIN arrears_list_b USING (pool_cut_off_date, loan_identifier)
    WHERE t.current_balance > 0
), moves AS MATERIALIZED (
    SELECT a.state AS from_state, coalesce(b.state, 'closed') AS to_state, count(*) AS n
    FROM open_months a LEFT JOIN open_months b
      ON b.loan_identifier = a.loan_identifier
     AND b.pool_cut_off_date = last_day(a.pool_cut_off_date + 1)
    WHERE last_day(a.pool_cut_off_date + 1) IN (SELECT pool_cut_off_date FROM esma_tape_load)
    GROUP BY ALL
), states AS (
    SELECT from_state AS state FROM moves UNION SELECT to_state FROM moves
), one_month AS MATERIALIZED (
    SELECT from_state, to_state, coalesce(
        coalesce(n, 0) / sum(n) OVER (PARTITION BY from_state), (from_state = to_state)::INT) AS p
    FROM (SELECT a.state AS from_state, b.state AS to_state FROM states a, states b)
    LEFT JOIN moves USING (from_state, to_state)
), projected AS (
    SELECT from_state, to_state, 1 AS horizon, p AS probability FROM one_month
    UNION ALL
    SELECT a.from_state, b.to_state, horizon + 1, sum(probability * p)
    FROM projected a JOIN one_month b ON b.from_state = a.to_state
    WHERE horizon < 12
    GROUP BY ALL
)
FROM projected
