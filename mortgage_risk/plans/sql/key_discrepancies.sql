WITH source AS (
    SELECT etl_updated::DATE AS load_date, concat(nr_lnng, nr_lnngdl) AS loan_identifier
    FROM bo_tranches
    QUALIFY etl_updated = max(etl_updated) OVER (PARTITION BY etl_updated::DATE)
), tape AS (
    SELECT pool_cut_off_date, loan_identifier
    FROM esma_tape_load
    WHERE pool_cut_off_date IN (SELECT load_date FROM source)
)
SELECT *, 'source_only' AS side FROM (FROM source EXCEPT FROM tape)
UNION ALL
SELECT *, 'tape_only' FROM (FROM tape EXCEPT FROM source)
