WITH RECURSIVE parents AS (
    SELECT rare.word, first(common.word ORDER BY common.pos) AS parent
    FROM review_word_ranks rare JOIN review_word_ranks common ON common.count >= 10 * rare.count
    WHERE length(rare.word) >= 5 AND length(common.word) >= 5
      AND CASE WHEN abs(length(rare.word) - length(common.word)) <= 1
               THEN levenshtein(rare.word, common.word) = 1 END
    GROUP BY rare.word
),
ancestors AS (
    SELECT word, word AS root FROM review_word_ranks
    UNION ALL SELECT a.word, p.parent FROM ancestors a JOIN parents p ON p.word = a.root
)
SELECT word, count, parent, root, (sum(count) OVER (PARTITION BY root))::BIGINT AS root_count
FROM review_word_ranks JOIN ancestors USING (word) LEFT JOIN parents USING (word)
WHERE root NOT IN (SELECT word FROM parents)
