SELECT category, asin, avg,
       row_number() OVER (PARTITION BY category, asin ORDER BY count(*) DESC, word)::INT AS pos,
       word, count(*) AS count
FROM (SELECT DISTINCT category, asin, avg FROM winners) JOIN review_words USING (asin)
GROUP BY category, asin, avg, word
QUALIFY pos <= 50
