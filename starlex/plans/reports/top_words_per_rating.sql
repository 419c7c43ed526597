SELECT rating, pos, word, count, word || chr(9) || count AS line
FROM rating_word_ranks
WHERE pos <= 500
