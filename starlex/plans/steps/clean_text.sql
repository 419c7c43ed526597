SELECT file_name, line_no, cleaned FROM books
