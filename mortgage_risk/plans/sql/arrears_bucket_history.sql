SELECT bucket, count(DISTINCT borrower_identifier) AS borrowers
FROM arrears_lists
WHERE pool_cut_off_date BETWEEN '2024-10-31' AND '2026-09-30'
GROUP BY ALL
