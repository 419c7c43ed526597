SELECT row_number() OVER (ORDER BY avg DESC NULLS LAST, asin, meta_id) AS pos, * FROM candidates
