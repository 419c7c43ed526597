WITH scored AS (
    SELECT *, (stars + 100 * (sum(stars) OVER peers / sum(rated) OVER peers)) / (rated + 100) AS score
    FROM stats JOIN memberships USING (asin)
    WHERE rated >= 1
    WINDOW peers AS (PARTITION BY category)
)
SELECT category, row_number() OVER (PARTITION BY category ORDER BY score DESC, asin)::INT AS pos,
       asin, rated, avg, score
FROM scored
QUALIFY pos <= 20
