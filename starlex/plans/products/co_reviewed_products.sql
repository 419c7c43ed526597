SELECT asin, row_number() OVER (PARTITION BY asin ORDER BY shared / united DESC, other_asin)::INT AS pos,
       other_asin, shared, shared / united AS jaccard
FROM audience_overlaps
QUALIFY pos <= 10
