WITH latest AS (
    SELECT asin, count(*) AS new_num, avg(overall) FILTER (isfinite(overall)) AS new_avg
    FROM current_reviews
    WHERE asin IS NOT NULL
    GROUP BY asin
),
compared AS (
    SELECT asin, coalesce(stats.num, 0) AS old_num, stats.avg AS old_avg,
           coalesce(new_num, 0) AS num, new_avg AS avg
    FROM stats FULL JOIN latest USING (asin)
)
SELECT *, CASE WHEN old_num < 100 AND num >= 100 THEN 'entered'
               WHEN num < 100 AND old_num >= 100 THEN 'left' ELSE 'none' END AS crossing
FROM compared
