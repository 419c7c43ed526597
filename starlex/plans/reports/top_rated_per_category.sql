SELECT row_number() OVER (ORDER BY section, asin, meta_id)::INT AS pos,
       category, meta_id, asin, title, num, avg, line
FROM winner_lines
