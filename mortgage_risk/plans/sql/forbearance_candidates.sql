SELECT pool_cut_off_date, loan_identifier, borrower_identifier, '60 DPD+' AS reason,
    NULL::VARCHAR AS forbearance_date, NULL::VARCHAR AS forbearance_flag
FROM arrears_list_b
WHERE streak >= 2
