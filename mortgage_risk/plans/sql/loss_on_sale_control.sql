SELECT DISTINCT pool_cut_off_date, loan_identifier, loss_on_sale,
    try_cast(regexp_extract(number_months_in_arrears, '^ *(-?\d{1,9})(\.0+)? *$', 1) AS INT)
        AS arrears_counter,
    coalesce(loss_on_sale NOT IN ('ND5', '0', '0.00'), false) AS has_loss,
    coalesce(arrears_counter > 120, false) AS over_120
FROM esma_assemble
WHERE portfolio = 'B' AND (has_loss OR over_120)
