SELECT pos, word, count FROM file_word_ranks WHERE corpus = 'books' AND pos <= 2000
