SELECT match_id, "position", id, json_value(item, '$.attributes.name') ->> '$' AS name,
       json_value(item, '$.attributes.URL') ->> '$' AS url,
       json_value(item, '$.attributes.createdAt') ->> '$' AS created_at
FROM included_items WHERE type = 'asset'
