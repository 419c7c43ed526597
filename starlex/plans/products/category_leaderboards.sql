SELECT category, rank() OVER (PARTITION BY category ORDER BY avg DESC)::INT AS place, asin,
       (SELECT title FROM products p WHERE p.asin = q.asin AND title IS NOT NULL
        ORDER BY meta_id DESC LIMIT 1) AS title,
       num, avg
FROM qualified q JOIN all_memberships USING (asin)
WHERE avg IS NOT NULL
QUALIFY place <= 10
