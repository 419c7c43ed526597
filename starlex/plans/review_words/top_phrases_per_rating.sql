WITH triples AS (
    SELECT rating, word AS one, lead(word, 1) OVER text AS two, lead(word, 2) OVER text AS three
    FROM review_places
    WHERE rating IS NOT NULL
    WINDOW text AS (PARTITION BY review_id ORDER BY place)
),
phrases AS (
    SELECT rating, 2 AS n, one, two AS ending, one || ' ' || two AS phrase FROM triples
    UNION ALL SELECT rating, 3, one, three, one || ' ' || two || ' ' || three FROM triples
)
SELECT rating, n, row_number() OVER (PARTITION BY rating, n ORDER BY count(*) DESC, phrase)::INT AS pos,
       phrase, count(*) AS count
FROM phrases
WHERE phrase IS NOT NULL AND one NOT IN (FROM stop_words) AND ending NOT IN (FROM stop_words)
GROUP BY rating, n, phrase
QUALIFY pos <= 500
