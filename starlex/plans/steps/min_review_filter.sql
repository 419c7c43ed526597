SELECT asin, num FROM qualified
