WITH title_words AS (
    SELECT * FROM (
        SELECT asin,
               unnest(regexp_extract_all(lower(regexp_replace(title, '[^A-Za-z ]', '', 'g')), '[a-z]+')) AS word
        FROM products
    ) ANTI JOIN stop_words USING (word)
),
marked AS (
    SELECT asin, finite_overall, list_has_any(tokens, words) AS mentioning
    FROM review_facts JOIN (SELECT asin, list(word) AS words FROM title_words GROUP BY asin) USING (asin)
)
SELECT asin, count(*) AS num, count(*) FILTER (mentioning) AS mentions,
       avg(finite_overall) FILTER (mentioning) AS mention_avg,
       avg(finite_overall) FILTER (NOT mentioning) AS other_avg
FROM marked
GROUP BY asin
