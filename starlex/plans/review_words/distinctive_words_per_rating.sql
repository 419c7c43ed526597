WITH compared AS (
    SELECT rating, word, count, (sum(count) OVER (PARTITION BY word) - count)::BIGINT AS other_count,
           sum(count) OVER (PARTITION BY rating) AS total, sum(count) OVER () AS grand_total
    FROM rating_word_ranks
)
SELECT rating, row_number() OVER (PARTITION BY rating ORDER BY count / (other_count + 1) DESC, word)::INT AS pos,
       word, count, other_count, (count / total) / ((other_count + 1) / (grand_total - total + 1)) AS lift
FROM compared
WHERE count >= 10
QUALIFY pos <= 500
