SELECT asin, count(*) AS num, count(finite_overall) AS rated, avg(finite_overall) AS avg,
       count(*) FILTER (rating = 1) AS stars_1,
       count(*) FILTER (rating = 2) AS stars_2,
       count(*) FILTER (rating = 3) AS stars_3,
       count(*) FILTER (rating = 4) AS stars_4,
       count(*) FILTER (rating = 5) AS stars_5,
       num >= 100 AS enough
FROM review_facts
WHERE asin IS NOT NULL
GROUP BY asin
