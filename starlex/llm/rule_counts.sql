WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS content,
           regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(content, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS place,
           unnest([array_to_string(words[n:n + 7], ' ') FOR n IN range(1, len(words) - 6)]) AS phrase
    FROM texts
),
recurring AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeated
    FROM recurring, range(8) AS steps (step)
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
