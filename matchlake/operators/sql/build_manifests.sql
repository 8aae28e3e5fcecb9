SELECT match_id, CASE WHEN telemetry_url <> '' THEN 'written' ELSE 'no_url' END AS outcome,
       telemetry_url, map_name, game_mode, json_value(body, '$.data.attributes.createdAt') ->> '$' AS match_created_at,
       CAST(to_json(struct_pack(match_id, telemetry_url, map_name, game_mode)) AS VARCHAR) AS raw_manifest
FROM match_documents JOIN match_facts USING (match_id) LEFT JOIN telemetry_urls USING (match_id)
