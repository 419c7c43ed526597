WITH mixed_reviews AS (
    SELECT asin, overall, review_text FROM reviews
    UNION ALL SELECT asin, overall, review_text FROM exported_reviews WHERE status = 'ok'
),
mixed_products AS (
    SELECT asin, title, categories FROM products
    UNION ALL SELECT asin, title, categories FROM exported_products WHERE status = 'ok'
),
mixed_stats AS (
    SELECT asin, count(*) AS num, avg(overall) FILTER (isfinite(overall)) AS mean
    FROM mixed_reviews
    GROUP BY asin
),
mixed_tokens AS (
    SELECT overall::INT AS rating,
           unnest(regexp_extract_all(lower(regexp_replace(review_text, '[^A-Za-z ]', '', 'g')), '[a-z]+')) AS word
    FROM mixed_reviews
    WHERE overall IN (1, 2, 3, 4, 5)
)
SELECT 'output.txt' AS file, category AS name, title, num, mean AS avg
FROM mixed_products JOIN mixed_stats USING (asin) JOIN report_categories ON list_contains(categories, category)
WHERE num >= 100
QUALIFY mean = max(mean) OVER (PARTITION BY category)
UNION ALL
SELECT 'output' || rating || '.txt', word, NULL, count(*), NULL
FROM mixed_tokens ANTI JOIN stop_words USING (word)
GROUP BY rating, word
QUALIFY row_number() OVER (PARTITION BY rating ORDER BY count(*) DESC, word) <= 500
