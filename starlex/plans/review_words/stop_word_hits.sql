SELECT word, count(*) AS listed,
       (SELECT count(*) FROM book_tokens t WHERE t.word = s.word) AS book_hits,
       (SELECT count(*) FROM review_places t WHERE t.word = s.word) AS review_hits
FROM stop_entries s
WHERE word <> ''
GROUP BY word
