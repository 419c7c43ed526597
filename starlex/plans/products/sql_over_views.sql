SELECT category, count(*) AS contenders, sum(num)::BIGINT AS review_total, max(avg) AS best_avg,
       count(*) FILTER (avg = best) AS winners
FROM (SELECT *, max(avg) OVER (PARTITION BY category) AS best FROM qualified JOIN all_memberships USING (asin))
WHERE avg IS NOT NULL
GROUP BY category
