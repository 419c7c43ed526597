WITH marked AS (
    SELECT *, reviewer_id IS NULL OR 1 = row_number() OVER (
                  PARTITION BY asin, reviewer_id ORDER BY reviewed_at DESC NULLS LAST, review_id DESC
              ) AS is_vote
    FROM review_facts
),
votes AS (
    SELECT asin, count(*) FILTER (is_vote) AS num, avg(finite_overall) FILTER (is_vote) AS avg,
           count(*) FILTER (NOT is_vote) AS dropped
    FROM marked
    GROUP BY asin
)
SELECT category, asin, num, avg, dropped
FROM votes JOIN memberships USING (asin)
WHERE num >= 100
QUALIFY avg = max(avg) OVER (PARTITION BY category)
