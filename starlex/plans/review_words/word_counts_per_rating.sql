SELECT word,
       count(*) FILTER (rating = 1) AS count_1,
       count(*) FILTER (rating = 2) AS count_2,
       count(*) FILTER (rating = 3) AS count_3,
       count(*) FILTER (rating = 4) AS count_4,
       count(*) FILTER (rating = 5) AS count_5,
       count(*) AS total
FROM review_words
WHERE rating IS NOT NULL
GROUP BY word
