SELECT m.pool_cut_off_date, count(DISTINCT borrower_identifier) AS borrowers
FROM (SELECT DISTINCT pool_cut_off_date FROM esma_tape_load) m
LEFT JOIN arrears_list_b l
  ON bucket = 'default'
 AND l.pool_cut_off_date BETWEEN m.pool_cut_off_date - INTERVAL 3 YEAR AND m.pool_cut_off_date
GROUP BY ALL
