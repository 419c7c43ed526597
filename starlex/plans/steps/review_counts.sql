SELECT asin, num FROM stats
