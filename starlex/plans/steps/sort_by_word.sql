SELECT row_number() OVER (ORDER BY word) AS pos, word, count FROM review_word_ranks
