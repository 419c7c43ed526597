SELECT row_number() OVER (ORDER BY count(*) DESC, word)::INT AS pos, word, count(*) AS count
FROM document_words
GROUP BY word
QUALIFY pos <= 2000
