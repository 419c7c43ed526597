WITH lists AS (SELECT * FROM rating_word_ranks WHERE pos <= 500),
pairs AS (SELECT a::INT AS rating_a, b::INT AS rating_b FROM range(1, 6) x (a) JOIN range(1, 6) y (b) ON a < b),
shifts AS (
    SELECT a.rating AS rating_a, b.rating AS rating_b, abs(a.pos - b.pos) AS shift
    FROM lists a JOIN lists b USING (word)
)
SELECT rating_a, rating_b, count(shift) AS shared,
       count(shift) / (SELECT nullif(count(DISTINCT word), 0) FROM lists WHERE rating IN (rating_a, rating_b)) AS jaccard,
       avg(shift) AS mean_shift
FROM pairs LEFT JOIN shifts USING (rating_a, rating_b)
GROUP BY rating_a, rating_b
