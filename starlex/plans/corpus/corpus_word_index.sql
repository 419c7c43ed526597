SELECT word, file_name, count(*) AS count, list(DISTINCT line_no ORDER BY line_no) AS line_nos
FROM book_words
GROUP BY word, file_name
