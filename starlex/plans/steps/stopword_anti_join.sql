SELECT file_name, line_no, word FROM quote_words
