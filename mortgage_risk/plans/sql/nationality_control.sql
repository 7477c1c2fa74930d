WITH persons AS (
    FROM extract_records WHERE base_name = 'consumers' QUALIFY file_date = max(file_date) OVER ()
)
SELECT pool_cut_off_date, loan_origination_date, count(DISTINCT borrower_identifier) AS borrowers
FROM esma_tape_load JOIN persons ON borrower_identifier = field['nr_pers']
WHERE loan_origination_date > '2025-10-31'
  AND upper(field['kd_ntnltt']) NOT IN (
      'AT', 'BE', 'BG', 'CH', 'CY', 'CZ', 'DE', 'DK', 'EE', 'EL', 'ES', 'FI', 'FR', 'GR', 'HR',
      'HU', 'IE', 'IS', 'IT', 'LI', 'LT', 'LU', 'LV', 'MT', 'NL', 'NO', 'PL', 'PT', 'RO', 'SE',
      'SI', 'SK')
GROUP BY ALL
