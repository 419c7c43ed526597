SELECT CASE WHEN status = 'rejected' THEN status
            WHEN overall IN (1, 2, 3, 4, 5) THEN overall::INT::VARCHAR ELSE 'unrated' END AS bucket,
       count(*) AS num, count(review_text) AS with_text, count(DISTINCT asin) AS asins
FROM exported_reviews
GROUP BY bucket
