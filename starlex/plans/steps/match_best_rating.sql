SELECT category, meta_id, asin, title, num, avg
FROM candidates JOIN (SELECT DISTINCT category, avg FROM winners) USING (avg)
