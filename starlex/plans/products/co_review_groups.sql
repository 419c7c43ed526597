WITH RECURSIVE reachable AS (
    SELECT asin, asin AS reached FROM qualified
    UNION
    SELECT r.asin, other_asin
    FROM reachable r JOIN audience_overlaps o ON o.asin = r.reached
    WHERE 20 * shared >= united
)
SELECT asin, min(reached) AS group_asin, count(*) AS group_size FROM reachable GROUP BY asin
