SELECT review_id, asin, overall FROM reviews
