SELECT review_id, rating, asin, review_text FROM review_facts WHERE rating IS NOT NULL
