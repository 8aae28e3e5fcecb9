SELECT event_type, replace(node.fullkey, '"', '') AS path,
       CASE node.type WHEN 'OBJECT' THEN 'dict' WHEN 'ARRAY' THEN 'list' WHEN 'VARCHAR' THEN 'str'
            WHEN 'BOOLEAN' THEN 'bool' WHEN 'NULL' THEN 'NoneType' WHEN 'DOUBLE' THEN 'float' ELSE 'int' END AS type,
       count(*) AS event_count,
       CAST(make_timestamp(epoch_us(min(fetched_at))) AS DATE) AS first_seen,
       CAST(make_timestamp(epoch_us(max(fetched_at))) AS DATE) AS last_seen
FROM logged_events, json_tree(element) node
WHERE NOT regexp_matches(node.fullkey, '\[[1-9]')
GROUP BY 1, 2, 3
