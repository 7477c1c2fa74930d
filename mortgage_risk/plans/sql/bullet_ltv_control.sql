SELECT pool_cut_off_date, loan_identifier, borrower_identifier, original_balance, valuation_amount
FROM esma_tape_load
WHERE payment_type = 6
  AND original_balance::DECIMAL(30, 8) > 0.98 * valuation_amount::DECIMAL(30, 8)
