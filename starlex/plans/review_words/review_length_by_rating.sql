WITH lengths AS (
    SELECT r.rating, count(word)::INT AS length
    FROM review_facts r LEFT JOIN review_words USING (review_id)
    WHERE r.rating IS NOT NULL
    GROUP BY r.rating, review_id
)
SELECT rating, count(*) AS num, count(*) FILTER (length = 0) AS wordless,
       sum(length)::BIGINT AS total_words, avg(length) AS mean_words,
       quantile_disc(length, 0.5) AS median_words, quantile_disc(length, 0.9) AS p90_words,
       max(length) AS max_words
FROM lengths
GROUP BY rating
