SELECT row_id, nr_pers, as_of_date, portfolio, loan_identifier, stage,
    if(stage = 1, 2, stage) AS final_stage, onbalance_ead, ecl_on
FROM insurance_register_load
LEFT JOIN finance_feed ON borrower_identifier = nr_pers AND report_date = as_of_date
WHERE as_of_date IS NOT NULL AND provided <> 'Yes'
