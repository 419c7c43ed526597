WITH counts AS (
    SELECT asin, CASE WHEN rating > 3 THEN 'praise' ELSE 'complaint' END AS side, word, count(*) AS count
    FROM review_words SEMI JOIN qualified USING (asin)
    WHERE rating <> 3
    GROUP BY ALL
)
SELECT asin, side, row_number() OVER (PARTITION BY asin, side ORDER BY count DESC, word)::INT AS pos,
       word, count, (sum(count) OVER (PARTITION BY asin, word) - count)::BIGINT AS other_count
FROM counts
QUALIFY pos <= 10
