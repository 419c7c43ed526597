SELECT * REPLACE (make_timestamp(epoch_us(reviewed_at)) AS reviewed_at) FROM current_reviews
