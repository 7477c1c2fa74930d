SELECT 'A' AS portfolio, * FROM arrears_list_a
UNION ALL
SELECT 'B', * FROM arrears_list_b
