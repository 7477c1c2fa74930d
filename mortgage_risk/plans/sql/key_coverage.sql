WITH source AS (
    SELECT DISTINCT etl_updated::DATE AS load_date, concat(nr_lnng, nr_lnngdl) AS id, 1 AS booked
    FROM bo_tranches
    QUALIFY etl_updated = max(etl_updated) OVER (PARTITION BY etl_updated::DATE)
), tape AS (
    SELECT pool_cut_off_date AS load_date, loan_identifier AS id, 1 AS delivered
    FROM esma_tape_load
)
SELECT load_date, count(booked) AS in_source, count(delivered) AS in_tape,
    count(*) FILTER (delivered IS NULL) AS missing_in_tape,
    count(*) FILTER (booked IS NULL) AS extra_in_tape
FROM source FULL JOIN tape USING (load_date, id)
GROUP BY ALL
HAVING in_source > 0
