SELECT word, count(*) AS count FROM book_tokens JOIN stop_words USING (word) GROUP BY word
