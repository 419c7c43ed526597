WITH counts AS (SELECT asin, word, count(*) AS count FROM review_words WHERE asin IS NOT NULL GROUP BY ALL),
scored AS (
    SELECT *, count * ln((SELECT count(DISTINCT asin) FROM counts) / count(*) OVER (PARTITION BY word)) AS score
    FROM counts
)
SELECT asin, row_number() OVER (PARTITION BY asin ORDER BY score DESC, word)::INT AS pos, word, count, score
FROM scored
QUALIFY pos <= 10
