SELECT category, meta_id, asin, title, num, avg,
       row_number() OVER (PARTITION BY category ORDER BY avg DESC, asin, meta_id) = 1 AS is_first
FROM contenders
