SELECT review_id, lower(regexp_replace(review_text, '[^A-Za-z ]', '', 'g')) AS cleaned FROM reviews
