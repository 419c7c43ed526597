WITH standings AS (
    SELECT year, asin, count(*) AS num, avg(finite_overall) AS avg
    FROM review_facts JOIN (SELECT DISTINCT year(day)::INT AS year FROM review_facts) ON year(day) <= year
    GROUP BY year, asin
)
SELECT year, category, asin, num, avg
FROM standings JOIN memberships USING (asin)
WHERE num >= 100
QUALIFY avg = max(avg) OVER (PARTITION BY year, category)
