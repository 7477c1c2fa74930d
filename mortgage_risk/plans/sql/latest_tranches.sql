SELECT DISTINCT * FROM bo_tranches WHERE etl_updated = (SELECT max(etl_updated) FROM bo_tranches)
