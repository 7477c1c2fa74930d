SELECT DISTINCT *
FROM mo_collateral
WHERE etl_updated = (SELECT max(etl_updated) FROM mo_collateral)
