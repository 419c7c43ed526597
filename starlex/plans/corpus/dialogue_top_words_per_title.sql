WITH titled AS (
    SELECT last_value(CASE WHEN starts_with(line, '# ') THEN substr(line, 3) END IGNORE NULLS)
               OVER (PARTITION BY file_name ORDER BY line_no) AS title,
           CASE WHEN starts_with(line, ' ') THEN line
                WHEN starts_with(line, '# ') OR starts_with(line, '[') THEN NULL
                WHEN contains(line, ':') THEN substr(line, strpos(line, ':') + 1) END AS spoken
    FROM quotes
),
spoken_tokens AS (
    SELECT title,
           unnest(regexp_extract_all(lower(regexp_replace(spoken, '[^A-Za-z ]', '', 'g')), '[a-z]+')) AS word
    FROM titled
    WHERE title IS NOT NULL
)
SELECT title, row_number() OVER (PARTITION BY title ORDER BY count(*) DESC, word)::INT AS pos,
       word, count(*) AS count
FROM spoken_tokens ANTI JOIN stop_words USING (word)
GROUP BY title, word
QUALIFY pos <= 20
