SELECT DISTINCT * FROM search_records
