SELECT replace(piece, ' ', '') AS line_hex
FROM (
    SELECT unnest(regexp_split_to_array(
        regexp_replace(regexp_replace(hex(line_bytes), '..', '\0 ', 'g'), '0[AD] $', ''), '0[AD] '
    )) AS piece
    FROM quote_lines
)
