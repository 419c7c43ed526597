WITH listed AS (
    SELECT asin, count(*) AS all_rows, count(*) - count(title) AS untitled_rows
    FROM products
    WHERE asin IS NOT NULL
    GROUP BY asin
),
entries AS (
    SELECT asin, count(*) AS times
    FROM products JOIN report_categories ON list_contains(categories, category)
    WHERE asin IS NOT NULL
    GROUP BY asin, category
)
SELECT asin, coalesce(stats.num, 0) AS num, coalesce(all_rows, 0) AS listings,
       coalesce(untitled_rows, 0) AS untitled,
       CASE WHEN stats.num IS NULL THEN 'unreviewed'
            WHEN all_rows IS NULL THEN 'unlisted'
            WHEN stats.num < 100 THEN 'too_few'
            WHEN avg IS NULL THEN 'unrated'
            WHEN asin NOT IN (SELECT asin FROM entries) THEN 'outside'
            WHEN asin IN (SELECT asin FROM entries WHERE times > 1) THEN 'repeated'
            ELSE 'competes' END AS status
FROM stats FULL JOIN listed USING (asin)
