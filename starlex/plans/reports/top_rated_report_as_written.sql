SELECT row_number() OVER (ORDER BY section, asin, meta_id)::INT AS pos,
       CASE category WHEN 'Video Games' THEN 'Toys & Games'
                     WHEN 'Toys & Games' THEN 'Video Games' ELSE category END AS label,
       meta_id, asin, title, num, avg
FROM candidates JOIN (SELECT DISTINCT section, category, avg FROM winners) USING (avg)
