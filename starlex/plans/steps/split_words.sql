SELECT file_name, line_no, string_split(cleaned, ' ') AS pieces FROM books
