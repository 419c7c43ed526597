SELECT asin, review_id, make_timestamp(epoch_us(stored_at)) AS stored_at,
       avg(finite_overall) OVER arrival AS avg
FROM review_facts
WHERE asin IS NOT NULL
WINDOW arrival AS (PARTITION BY asin ORDER BY review_id)
QUALIFY row_number() OVER arrival = 100
