SELECT category, meta_id, asin, title
FROM products JOIN report_categories ON list_contains(categories, category)
