WITH lengths AS (SELECT review_id, count(*) AS size FROM review_words GROUP BY review_id),
totals AS (SELECT count(*) AS worded, avg(size) AS mean_size FROM lengths),
postings AS (
    SELECT word, review_id, count(*) AS uses, count(*) OVER (PARTITION BY word) AS holders
    FROM review_words
    GROUP BY word, review_id
),
searches AS (
    SELECT DISTINCT meta_id,
           unnest(regexp_extract_all(lower(regexp_replace(title, '[^A-Za-z ]', '', 'g')), '[a-z]+')) AS word
    FROM products SEMI JOIN (SELECT asin FROM stats ORDER BY num DESC, asin LIMIT 100) USING (asin)
),
scores AS (
    SELECT meta_id, review_id,
           sum(ln((worded + 1) / (holders + 0.5)) * 2.2 * uses / (uses + 0.3 + 0.9 * size / mean_size)) AS score
    FROM searches JOIN postings USING (word) JOIN lengths USING (review_id), totals
    GROUP BY meta_id, review_id
)
SELECT meta_id, row_number() OVER (PARTITION BY meta_id ORDER BY round(score, 11) DESC, review_id)::INT AS pos,
       review_id, score
FROM scores
QUALIFY pos <= 10
