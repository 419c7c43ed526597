SELECT pos, word, count FROM review_word_ranks WHERE pos <= 2000
