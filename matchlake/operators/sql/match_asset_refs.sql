WITH refs AS (
    SELECT match_id, CAST(generate_subscripts(entries, 1) - 1 AS INT) AS "position",
           json_value(unnest(entries), 'type') ->> '$' AS type, json_value(unnest(entries), 'id') ->> '$' AS asset_id
    FROM (SELECT match_id, body -> '$.data.relationships.assets.data[*]' AS entries FROM match_documents)
)
SELECT *,
       EXISTS (FROM included_items i WHERE i.match_id = r.match_id AND i.type = r.type AND i.id = asset_id) AS resolved
FROM refs r
