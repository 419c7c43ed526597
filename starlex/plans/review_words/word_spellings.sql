WITH counted AS (
    SELECT spelling, lower(regexp_replace(spelling, '[^A-Za-z]', '', 'g')) AS word, count(*) AS uses
    FROM (SELECT unnest(string_split(review_text, ' ')) AS spelling FROM reviews)
    GROUP BY spelling
)
SELECT word, sum(uses)::BIGINT AS count, count(*) AS spellings,
       coalesce(sum(uses) FILTER (NOT regexp_full_match(spelling, '[A-Za-z]+')), 0)::BIGINT AS altered,
       first(spelling ORDER BY uses DESC, spelling) AS top_spelling, max(uses) AS top_count
FROM counted ANTI JOIN stop_words USING (word)
WHERE word <> ''
GROUP BY word
ORDER BY count DESC, word
LIMIT 2000
