SELECT DATE '2025-11-10' + range::INT AS search_date FROM range(365)
