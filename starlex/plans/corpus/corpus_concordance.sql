SELECT file_name, row_number() OVER text AS token_no, line_no, word,
       coalesce(string_agg(word, ' ') OVER (text ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), '') AS left_text,
       coalesce(string_agg(word, ' ') OVER (text ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING), '') AS right_text
FROM book_tokens
WINDOW text AS (PARTITION BY file_name ORDER BY line_no, place)
QUALIFY word IN (SELECT word FROM book_counts ORDER BY count DESC, word LIMIT 20)
