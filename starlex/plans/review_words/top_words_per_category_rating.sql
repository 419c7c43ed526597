SELECT category, rating,
       row_number() OVER (PARTITION BY category, rating ORDER BY count(*) DESC, word)::INT AS pos,
       word, count(*) AS count
FROM review_words JOIN memberships USING (asin)
WHERE rating IS NOT NULL
GROUP BY category, rating, word
QUALIFY pos <= 500
