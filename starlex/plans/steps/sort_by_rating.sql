SELECT row_number() OVER (ORDER BY avg DESC NULLS LAST, asin) AS pos, asin, num, avg FROM qualified
