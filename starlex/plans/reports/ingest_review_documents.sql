SELECT file_name, line_no, status, asin, overall, review_text FROM exported_reviews
