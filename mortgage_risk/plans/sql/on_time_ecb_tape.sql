FROM ecb_tape
WHERE etl_row IN (
    SELECT etl_row FROM ecb_dated_rows WHERE etl_updated::DATE - pool_cut_off_date <= 14)
