SELECT unnest(string_split(line, chr(10))) AS line FROM winner_lines
