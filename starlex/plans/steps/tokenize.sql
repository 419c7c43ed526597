SELECT file_name, line_no, unnest(string_split(cleaned, ' ')) AS word FROM books
