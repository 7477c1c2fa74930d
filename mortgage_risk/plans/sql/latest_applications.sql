SELECT DISTINCT *
FROM mo_applications
WHERE etl_updated = (SELECT max(etl_updated) FROM mo_applications)
