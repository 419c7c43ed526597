SELECT file_name, line_no, regexp_replace(line_text, '^[\s\v]+|[\s\v]+$', '', 'g') AS stripped
FROM book_lines
