SELECT row_number() OVER ranked AS pos, word, count, (sum(count) OVER ranked)::BIGINT AS running_count,
       sum(count) OVER ranked / sum(count) OVER () AS coverage
FROM book_counts
WINDOW ranked AS (ORDER BY count DESC, word)
