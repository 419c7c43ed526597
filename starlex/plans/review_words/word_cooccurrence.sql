WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS users
    FROM (SELECT DISTINCT review_id, word FROM review_words JOIN review_word_ranks USING (word) WHERE pos <= 500)
)
SELECT a.word AS word_a, b.word AS word_b, count(*) AS together,
       count(*) * (SELECT count(*) FROM reviews) / (a.users * b.users) AS lift
FROM uses a JOIN uses b ON a.review_id = b.review_id AND a.word < b.word
GROUP BY a.word, b.word, a.users, b.users
