SELECT word, count(*) AS count FROM document_words GROUP BY word
