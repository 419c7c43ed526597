WITH training AS (SELECT review_id, rating FROM review_facts WHERE rating IS NOT NULL AND review_id % 5 <> 0),
counts AS (
    SELECT rating AS label, word, count(*) AS uses
    FROM review_words SEMI JOIN training USING (review_id)
    GROUP BY ALL
),
labels AS (
    SELECT rating AS label, ln(count(*) / sum(count(*)) OVER ()) AS prior,
           (SELECT coalesce(sum(uses), 0) FROM counts WHERE counts.label = rating)
               + (SELECT count(DISTINCT word) FROM counts) AS mass
    FROM training
    GROUP BY rating
),
asked AS (
    SELECT review_id, rating, unnest([1, 2, 3, 4, 5]) AS label
    FROM review_facts ANTI JOIN training USING (review_id)
),
known AS (SELECT review_id, word FROM review_words SEMI JOIN counts USING (word))
SELECT review_id, rating, label AS predicted,
       prior + coalesce(sum(ln((coalesce(uses, 0) + 1) / mass)) FILTER (word IS NOT NULL), 0) AS log_score
FROM asked JOIN labels USING (label) LEFT JOIN known USING (review_id) LEFT JOIN counts USING (label, word)
GROUP BY review_id, rating, label, prior
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY log_score DESC, label DESC) = 1
