SELECT asin, num, avg FROM qualified
