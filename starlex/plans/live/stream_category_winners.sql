SELECT category, meta_id, asin, title, num, avg FROM winners
