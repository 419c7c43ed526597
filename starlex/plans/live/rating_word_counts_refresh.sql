WITH current_tokens AS (
    SELECT overall::INT AS rating,
           unnest(regexp_extract_all(lower(regexp_replace(review_text, '[^A-Za-z ]', '', 'g')), '[a-z]+')) AS word
    FROM current_reviews
    WHERE overall IN (1, 2, 3, 4, 5)
),
latest AS (
    SELECT rating, row_number() OVER (PARTITION BY rating ORDER BY count(*) DESC, word)::INT AS pos,
           word, count(*) AS count
    FROM current_tokens ANTI JOIN stop_words USING (word)
    GROUP BY rating, word
)
SELECT latest.*, coalesce(earlier.count, 0) AS old_count
FROM latest LEFT JOIN rating_word_ranks earlier USING (rating, word)
WHERE latest.pos <= 500
