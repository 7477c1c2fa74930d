SELECT *
FROM ecb_dated_rows
WHERE pool_cut_off_date = last_day(pool_cut_off_date)
  AND NOT regexp_full_match(loan_identifier, '|ND|ND,[1-6]')
  AND NOT regexp_full_match(borrower_identifier, '|ND|ND,[1-6]')
