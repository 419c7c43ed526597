SELECT file_name, line_no,
       translate(line_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
FROM book_lines
