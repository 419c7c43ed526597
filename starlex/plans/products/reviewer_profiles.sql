WITH judged AS (
    SELECT reviewer_id, asin, rating, count(day) OVER (PARTITION BY reviewer_id, day) AS that_day,
           CASE WHEN asin IS NOT NULL AND rating IS NOT NULL THEN avg(rating) OVER (
               PARTITION BY asin ORDER BY reviewer_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
           ) END AS consensus
    FROM review_facts
)
SELECT reviewer_id, count(*) AS num, count(DISTINCT asin) AS asins, max(that_day) AS busiest_day_num,
       avg(rating) AS avg, count(consensus) AS compared, avg(consensus) AS others_avg,
       avg(abs(rating - consensus)) AS gap
FROM judged
WHERE reviewer_id IS NOT NULL
GROUP BY reviewer_id
