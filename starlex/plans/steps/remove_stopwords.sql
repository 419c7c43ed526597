SELECT file_name, line_no, word FROM book_words
