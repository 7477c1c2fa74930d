SELECT DISTINCT * FROM bo_loans WHERE etl_updated = (SELECT max(etl_updated) FROM bo_loans)
