SELECT min_reviews, category, asin, num, avg, count(*) OVER contest AS contenders
FROM stats JOIN memberships USING (asin)
JOIN (VALUES (10), (30), (100), (300), (1000)) thresholds (min_reviews) ON num >= min_reviews
WHERE avg IS NOT NULL
WINDOW contest AS (PARTITION BY min_reviews, category)
QUALIFY avg = max(avg) OVER contest
