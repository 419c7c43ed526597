SELECT unnest(regexp_split_to_array(regexp_replace(line_text, '[\r\n]$', ''), '[\r\n]')) AS value
FROM book_lines
