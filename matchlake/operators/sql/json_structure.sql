WITH RECURSIVE bodies AS (
    SELECT 'match' AS source, response_id AS doc_id, body FROM match_responses WHERE status = 200
    UNION ALL SELECT 'telemetry', download_id, body FROM telemetry_responses WHERE status = 200
), nodes AS (
    SELECT source, doc_id, '$' AS path, try_cast(body AS JSON) AS node FROM bodies WHERE json_valid(body)
    UNION ALL
    SELECT source, doc_id, path || unnest(steps), unnest(members)
    FROM (
        SELECT source, doc_id, path, json_type(node) = 'OBJECT' AS is_object,
               CASE WHEN is_object THEN ['.' || key FOR key IN json_keys(node)] ELSE ['[0]'] END AS steps,
               CASE WHEN is_object THEN json_extract(node, '$.*') ELSE [json_extract(node, '$[0]')] END AS members
        FROM nodes WHERE is_object OR json_array_length(node) > 0
    )
)
SELECT source, doc_id, path,
       CASE json_type(node) WHEN 'OBJECT' THEN 'dict' WHEN 'ARRAY' THEN 'list' WHEN 'VARCHAR' THEN 'str'
            WHEN 'BOOLEAN' THEN 'bool' WHEN 'NULL' THEN 'NoneType' WHEN 'DOUBLE' THEN 'float' ELSE 'int' END AS type
FROM nodes
