WITH RECURSIVE holdings AS MATERIALIZED (
    SELECT DISTINCT borrower_identifier, property_identifier
    FROM esma_assemble
    WHERE portfolio = 'B'
), reach AS (
    SELECT DISTINCT borrower_identifier, borrower_identifier AS reached FROM holdings
    UNION
    SELECT r.borrower_identifier, b.borrower_identifier
    FROM reach r
    JOIN holdings a ON a.borrower_identifier = r.reached
    JOIN holdings b USING (property_identifier)
), owed AS (
    SELECT borrower_identifier AS reached, sum(current_balance) AS balance
    FROM esma_tape_load
    WHERE pool_cut_off_date = '2026-09-30'
    GROUP BY ALL
)
SELECT borrower_identifier, min(reached) AS group_id, count(*) AS group_size,
    coalesce(sum(balance), 0) AS group_balance
FROM reach LEFT JOIN owed USING (reached)
GROUP BY ALL
