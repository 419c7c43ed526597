WITH sizes AS (SELECT rating, count(*) AS size FROM review_facts WHERE rating IS NOT NULL GROUP BY rating),
shares AS (
    SELECT word, count(DISTINCT review_id) / size AS share
    FROM review_words JOIN sizes USING (rating)
    GROUP BY word, rating, size
)
SELECT word, min(share) AS min_share, max(share) AS max_share
FROM shares
GROUP BY word
HAVING count(*) = (SELECT count(*) FROM sizes) AND min_share >= 0.01 AND max_share <= 2 * min_share
