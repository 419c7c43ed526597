WITH pairs AS (
    SELECT word AS first_word,
           lead(word) OVER (PARTITION BY file_name ORDER BY line_no, place) AS second_word
    FROM book_tokens
)
SELECT first_word, second_word, count(*) AS count,
       count(*) * (SELECT count(*) FROM book_words) / (a.count * b.count) AS lift
FROM pairs JOIN book_counts a ON a.word = first_word JOIN book_counts b ON b.word = second_word
GROUP BY first_word, second_word, a.count, b.count
HAVING count(*) >= 5
