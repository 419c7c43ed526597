SELECT meta_id, asin, title, categories, num, avg FROM candidates
