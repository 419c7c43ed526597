SELECT asin, overall, review_text FROM exported_reviews WHERE status = 'ok'
