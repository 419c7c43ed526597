-- Definitions that the statements beside the queries build on.
WITH
stop_entries AS (
    SELECT trim(entry, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS word
    FROM stop_lines
),
stop_words AS (SELECT DISTINCT word FROM stop_entries),
report_categories (section, category) AS (
    VALUES (1, 'CDs & Vinyl'), (2, 'Movies & TV'), (3, 'Video Games'), (4, 'Toys & Games')
),
books AS (
    SELECT *, lower(regexp_replace(line_text, '[^A-Za-z ]', '', 'g')) AS cleaned,
           regexp_extract_all(cleaned, '[a-z]+') AS tokens
    FROM book_lines
),
book_tokens AS (
    SELECT file_name, line_no, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS word
    FROM books
),
book_words AS (SELECT * FROM book_tokens ANTI JOIN stop_words USING (word)),
book_counts AS (SELECT word, count(*) AS count FROM book_words GROUP BY word),
quotes AS (
    SELECT file_name, line_no,
           coalesce(array_to_string(
               [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(line_bytes), '..')], ''
           ), '') AS line
    FROM quote_lines
),
quote_words AS (
    SELECT * FROM (
        SELECT file_name, line_no,
               unnest(regexp_extract_all(lower(regexp_replace(line, '[^A-Za-z ]', '', 'g')), '[a-z]+')) AS word
        FROM quotes
    ) ANTI JOIN stop_words USING (word)
),
-- In text files and in documents, CR and LF end a word as well.
file_word_ranks AS (
    SELECT corpus, word, count(*) AS count,
           row_number() OVER (PARTITION BY corpus ORDER BY count(*) DESC, word)::INT AS pos
    FROM (
        SELECT corpus,
               unnest(regexp_extract_all(lower(regexp_replace(line, '[^A-Za-z \r\n]', '', 'g')), '[a-z]+')) AS word
        FROM (SELECT 'books' AS corpus, line_text AS line FROM book_lines
              UNION ALL SELECT 'dialogue', line FROM quotes)
    ) ANTI JOIN stop_words USING (word)
    GROUP BY corpus, word
),
document_words AS (
    SELECT * FROM (
        SELECT lang,
               unnest(regexp_extract_all(lower(regexp_replace(text, '[^A-Za-z \r\n]', '', 'g')), '[a-z]+')) AS word
        FROM documents
    ) ANTI JOIN stop_words USING (word)
),
review_facts AS (
    SELECT *,
           CASE WHEN overall IN (1, 2, 3, 4, 5) THEN overall::INT END AS rating,
           CASE WHEN isfinite(overall) THEN overall END AS finite_overall,
           make_timestamp(epoch_us(reviewed_at))::DATE AS day,
           regexp_extract_all(lower(regexp_replace(coalesce(review_text, ''), '[^A-Za-z ]', '', 'g')), '[a-z]+') AS tokens
    FROM reviews
),
review_places AS (
    SELECT review_id, asin, rating, day, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS word
    FROM review_facts
),
review_words AS (SELECT * FROM review_places ANTI JOIN stop_words USING (word)),
review_word_ranks AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, word)::INT AS pos, word, count(*) AS count
    FROM review_words
    GROUP BY word
),
rating_word_ranks AS (
    SELECT rating, row_number() OVER (PARTITION BY rating ORDER BY count(*) DESC, word)::INT AS pos,
           word, count(*) AS count
    FROM review_words
    WHERE rating IS NOT NULL
    GROUP BY rating, word
),
stats AS (
    SELECT asin, count(*) AS num, count(finite_overall) AS rated, sum(finite_overall) AS stars,
           stars / rated AS avg
    FROM review_facts
    WHERE asin IS NOT NULL
    GROUP BY asin
),
qualified AS (SELECT asin, num, avg FROM stats WHERE num >= 100),
candidates AS (SELECT meta_id, asin, title, categories, num, avg FROM products JOIN qualified USING (asin)),
contenders AS (
    SELECT section, category, meta_id, asin, title, num, avg
    FROM candidates JOIN report_categories ON list_contains(categories, category)
    WHERE avg IS NOT NULL
),
winners AS (SELECT * FROM contenders QUALIFY avg = max(avg) OVER (PARTITION BY category)),
printed_means AS (
    SELECT asin, regexp_replace(printf('%.12g', avg), '^(-?\d+)$', '\1.0') AS printed FROM stats
),
winner_lines AS (
    SELECT winners.*, concat_ws(chr(9), category, coalesce(title, 'None'), num, printed) AS line
    FROM winners JOIN printed_means USING (asin)
),
all_memberships AS (
    SELECT DISTINCT * FROM (SELECT asin, unnest(categories) AS category FROM products)
    WHERE asin IS NOT NULL AND category IS NOT NULL
),
memberships AS (SELECT * FROM all_memberships SEMI JOIN report_categories USING (category)),
audiences AS (
    SELECT *, count(*) OVER (PARTITION BY asin) AS size
    FROM (SELECT DISTINCT asin, reviewer_id FROM reviews SEMI JOIN qualified USING (asin)
          WHERE reviewer_id IS NOT NULL)
),
audience_overlaps AS (
    SELECT a.asin, b.asin AS other_asin, count(*) AS shared, a.size + b.size - count(*) AS united
    FROM audiences a JOIN audiences b ON a.reviewer_id = b.reviewer_id AND a.asin <> b.asin
    GROUP BY a.asin, b.asin, a.size, b.size
),
current_reviews AS (
    SELECT review_id, asin, overall, review_text, reviewer_id, reviewed_at, NULL::BIGINT AS last_change_id
    FROM reviews ANTI JOIN review_changes USING (review_id)
    UNION ALL
    SELECT review_id, asin, overall, review_text, reviewer_id, reviewed_at, change_id
    FROM review_changes
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY change_id DESC) = 1 AND op <> 'delete'
),
export_objects AS (
    SELECT export, file_name, line_no,
           CASE WHEN json_valid(doc) AND regexp_matches(doc, '^\s*\{') THEN doc::JSON END AS object,
           CASE WHEN object IS NULL THEN 'rejected' ELSE 'ok' END AS status,
           CASE WHEN json_type(object, '$.asin') = 'VARCHAR' THEN object ->> '$.asin' END AS asin
    FROM (SELECT 'reviews' AS export, * FROM review_dump UNION ALL SELECT 'products', * FROM product_dump)
),
exported_reviews AS (
    SELECT file_name, line_no, status, asin,
           CASE WHEN json_type(object, '$.overall') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  OR regexp_full_match(object ->> '$.overall', '[0-9]+(\.[0-9]+)?')
                THEN (object ->> '$.overall')::DOUBLE END AS overall,
           CASE WHEN json_type(object, '$.reviewText') = 'VARCHAR' THEN object ->> '$.reviewText' END AS review_text
    FROM export_objects
    WHERE export = 'reviews'
),
exported_products AS (
    SELECT file_name, line_no, status, asin,
           CASE WHEN json_type(object, '$.title') = 'VARCHAR' THEN object ->> '$.title' END AS title,
           CASE WHEN json_type(object, '$.categories') = 'ARRAY' THEN
               [json_extract_string(leaf, '$') FOR leaf IN flatten(
                   [CASE WHEN json_type(item) = 'ARRAY' THEN json_extract(item, '$[*]') ELSE [item] END
                    FOR item IN json_extract(object, '$.categories[*]')]
               ) IF json_type(leaf) = 'VARCHAR']
           END AS categories
    FROM export_objects
    WHERE export = 'products'
)
