SELECT category, date_trunc('week', day)::DATE AS week, count(*) FILTER (NOT late) AS num,
       avg(finite_overall) FILTER (NOT late) AS avg, count(*) FILTER (late) AS late_num
FROM (SELECT *, coalesce(stored_at > reviewed_at + INTERVAL 168 HOUR, false) AS late FROM review_facts)
JOIN memberships USING (asin)
WHERE day IS NOT NULL
GROUP BY category, week
