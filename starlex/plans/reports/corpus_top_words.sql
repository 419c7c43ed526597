SELECT pos, word, count, word || chr(9) || count AS line
FROM file_word_ranks
WHERE corpus = 'books' AND pos <= 2000
