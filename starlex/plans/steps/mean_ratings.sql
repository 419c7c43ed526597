SELECT asin, avg FROM stats
