WITH counts AS (
    SELECT date_trunc('month', day)::DATE AS month, word, count(*) AS count
    FROM review_words
    WHERE day IS NOT NULL
    GROUP BY ALL
),
totals AS (SELECT month, sum(count) AS total FROM counts GROUP BY month),
compared AS (
    SELECT c.month, c.word, c.count, coalesce(b.count, 0) AS prev_count, t.total, p.total AS prev_total
    FROM counts c
    JOIN totals t ON t.month = c.month
    JOIN totals p ON p.month = c.month - INTERVAL 1 MONTH
    LEFT JOIN counts b ON b.word = c.word AND b.month = p.month
    WHERE c.count >= 5
)
SELECT month, row_number() OVER (PARTITION BY month ORDER BY count / (prev_count + 1) DESC, word)::INT AS pos,
       word, count, prev_count, (count / total) / ((prev_count + 1) / prev_total) AS growth
FROM compared
QUALIFY pos <= 20
