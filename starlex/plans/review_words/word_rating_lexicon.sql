SELECT word, count(*) AS num, avg(rating) AS avg, stddev_pop(rating) AS spread,
       count(*) FILTER (rating <= 2) / count(*) AS low_share
FROM (SELECT DISTINCT review_id, rating, word FROM review_words WHERE rating IS NOT NULL)
GROUP BY word
HAVING num >= 20
