WITH bags AS (
    SELECT asin, CASE WHEN rating > 3 THEN 'praise' ELSE 'complaint' END AS side, review_id, word,
           count(*) AS uses
    FROM review_words SEMI JOIN qualified USING (asin)
    WHERE rating <> 3
    GROUP BY ALL
),
sums AS (SELECT asin, side, word, sum(uses) AS total FROM bags GROUP BY ALL),
squares AS (SELECT asin, side, sum(total * total) AS square FROM sums GROUP BY ALL),
scores AS (
    SELECT asin, side, review_id,
           sum(uses * (total - uses)) / nullif(sqrt(
               sum(uses * uses) * (square + sum((total - uses) * (total - uses) - total * total))
           ), 0) AS cosine
    FROM bags JOIN sums USING (asin, side, word) JOIN squares USING (asin, side)
    GROUP BY asin, side, review_id, square
)
SELECT scores.asin, side, count(*) OVER (PARTITION BY scores.asin, side) AS candidates, review_id,
       coalesce(cosine, 0) AS score, review_text
FROM scores JOIN reviews USING (review_id)
QUALIFY row_number() OVER (PARTITION BY scores.asin, side ORDER BY score DESC, review_id) = 1
