SELECT file_name, line_no, regexp_replace(line_text, '[^A-Za-z ]', '', 'g') AS letters FROM book_lines
