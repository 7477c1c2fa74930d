SELECT * REPLACE (
    CASE WHEN regexp_full_match(pool_cut_off_date, ' *\d\d[-./]\d\d[-./](19|2\d)\d\d *')
         THEN try_strptime(translate(trim(pool_cut_off_date), './', '--'), '%d-%m-%Y')::DATE
    END AS pool_cut_off_date)
FROM ecb_tape
