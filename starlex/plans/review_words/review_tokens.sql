WITH kept AS (SELECT review_id, list(word ORDER BY place) AS kept_words FROM review_words GROUP BY review_id)
SELECT review_id, coalesce(kept_words, []) AS words, (len(tokens) - len(words))::INT AS stopped
FROM review_facts LEFT JOIN kept USING (review_id)
