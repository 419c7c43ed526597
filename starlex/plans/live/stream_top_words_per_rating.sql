SELECT rating, pos, word, count FROM rating_word_ranks WHERE pos <= 500
