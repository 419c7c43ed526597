SELECT review_id, overall, rating FROM review_facts
