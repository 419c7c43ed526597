SELECT asin, concat_ws(chr(9), asin, num, coalesce(printed, 'None')) AS line
FROM stats JOIN printed_means USING (asin)
