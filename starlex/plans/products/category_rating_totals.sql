WITH labelled AS (
    SELECT coalesce(category, 'other') AS category, rating AS stars, asin, reviewer_id
    FROM review_facts LEFT JOIN memberships USING (asin)
    UNION ALL SELECT 'all', rating, asin, reviewer_id FROM review_facts
)
SELECT category, coalesce(stars, 0) AS rating, count(*) AS num, count(DISTINCT asin) AS asins,
       count(DISTINCT reviewer_id) AS reviewers, avg(stars) AS avg
FROM labelled
WHERE stars IS NOT NULL
GROUP BY category, ROLLUP (stars)
