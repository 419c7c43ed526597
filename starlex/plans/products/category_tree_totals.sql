WITH branches AS (
    SELECT asin,
           [CASE WHEN json_type(entry) = 'VARCHAR' THEN json_extract_string(entry, '$') ELSE '' END
            FOR entry IN json_extract(item, '$[*]')] || [''] AS names
    FROM (SELECT asin, unnest(json_extract(object, '$.categories[*]')) AS item
          FROM export_objects WHERE export = 'products' AND asin IS NOT NULL)
),
nodes AS (
    SELECT DISTINCT asin, depth::INT AS depth, array_to_string(names[1:depth], ' > ') AS path
    FROM (SELECT *, unnest(range(1, list_position(names, ''))) AS depth FROM branches)
)
SELECT depth, path, count(*) AS asins, coalesce(sum(num), 0)::BIGINT AS num,
       sum(stars) / sum(rated) AS avg, max(stats.avg) FILTER (stats.num >= 100) AS best_avg
FROM nodes LEFT JOIN stats USING (asin)
GROUP BY depth, path
