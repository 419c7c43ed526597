SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, word)::INT AS pos,
       word, count(*) AS count, count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS share
FROM book_words
GROUP BY file_name, word
QUALIFY pos <= 50
