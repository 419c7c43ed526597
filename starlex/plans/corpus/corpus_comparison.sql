WITH prose AS (
    SELECT word, count AS in_books, row_number() OVER (ORDER BY count DESC, word) AS book_pos
    FROM book_counts
),
dialogue AS (
    SELECT word, count(*) AS in_quotes, row_number() OVER (ORDER BY count(*) DESC, word) AS quote_pos
    FROM quote_words
    GROUP BY word
)
SELECT word, coalesce(in_books, 0) AS book_count, coalesce(in_quotes, 0) AS quote_count,
       book_pos, quote_pos,
       ((book_count + 1) / (SELECT count(*) + 1 FROM book_words))
           / ((quote_count + 1) / (SELECT count(*) + 1 FROM quote_words)) AS ratio
FROM prose FULL JOIN dialogue USING (word)
WHERE book_pos <= 2000 OR quote_pos <= 2000
