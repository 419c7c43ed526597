WITH busy_days AS (
    SELECT asin, day, count(*) AS num, avg(finite_overall) AS avg
    FROM review_facts
    WHERE asin IS NOT NULL AND day IS NOT NULL
    GROUP BY asin, day
    HAVING num >= 10
)
SELECT d.asin, d.day, num, avg, count(r.review_id) AS prior_num, avg(r.finite_overall) AS prior_avg
FROM busy_days d LEFT JOIN review_facts r ON r.asin = d.asin AND d.day - r.day BETWEEN 1 AND 28
GROUP BY d.asin, d.day, num, avg
HAVING num > prior_num
