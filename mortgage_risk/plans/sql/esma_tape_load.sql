SELECT * EXCLUDE (portfolio) FROM esma_typed_rows WHERE portfolio = 'B'
