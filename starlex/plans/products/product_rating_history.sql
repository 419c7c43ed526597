SELECT DISTINCT asin, month,
       count(*) OVER this_month AS num, avg(finite_overall) OVER this_month AS avg,
       count(*) OVER to_date AS running_num, avg(finite_overall) OVER to_date AS running_avg,
       avg(finite_overall) OVER (to_date RANGE INTERVAL 2 MONTH PRECEDING) AS recent_avg
FROM (SELECT *, date_trunc('month', day)::DATE AS month FROM review_facts)
WHERE asin IS NOT NULL AND month IS NOT NULL
WINDOW this_month AS (PARTITION BY asin, month), to_date AS (PARTITION BY asin ORDER BY month)
