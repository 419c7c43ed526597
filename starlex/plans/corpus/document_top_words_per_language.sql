SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, word)::INT AS pos,
       word, count(*) AS count
FROM document_words
GROUP BY lang, word
QUALIFY pos <= 2000
