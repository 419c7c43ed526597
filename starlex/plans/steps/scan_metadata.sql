SELECT asin, title, categories FROM exported_products WHERE status = 'ok'
