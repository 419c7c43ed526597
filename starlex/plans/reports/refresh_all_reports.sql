WITH names AS (
    SELECT unnest(['books', 'dialogue', 'categories']) AS report
    UNION ALL SELECT 'rating_' || rating FROM range(1, 6) ratings (rating)
),
lines AS (
    SELECT corpus AS report, count FROM file_word_ranks WHERE pos <= 2000
    UNION ALL SELECT 'rating_' || rating, count FROM rating_word_ranks WHERE pos <= 500
    UNION ALL SELECT 'categories', num FROM winners
)
SELECT report, count(count) AS line_count, coalesce(sum(count), 0)::BIGINT AS total
FROM names LEFT JOIN lines USING (report)
GROUP BY report
