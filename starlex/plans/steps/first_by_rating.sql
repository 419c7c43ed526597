SELECT category, meta_id, asin, title, num, avg
FROM contenders
QUALIFY row_number() OVER (PARTITION BY category ORDER BY avg DESC, asin, meta_id) = 1
