SELECT row_number() OVER (ORDER BY word) AS pos, word, count(*) AS count,
       count(DISTINCT file_name) AS files
FROM book_words
GROUP BY word
