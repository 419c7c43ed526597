SELECT file_name, line_no, status, asin, title, categories FROM exported_products
