SELECT match_id, json_value(d, 'type') ->> '$' AS type, json_value(d, 'id') ->> '$' AS id,
       json_value(d, '$.attributes.createdAt') ->> '$' AS attributes_created_at,
       try_cast(regexp_extract(json_value(d, '$.attributes.duration'), '^-?\d+$') AS BIGINT) AS attributes_duration,
       json_value(d, '$.attributes.gameMode') ->> '$' AS attributes_game_mode,
       json_value(d, '$.attributes.mapName') ->> '$' AS attributes_map_name,
       try_cast(regexp_extract(json_value(d, '$.attributes.isCustomMatch'), '^[a-z]+$') AS BOOLEAN)
           AS attributes_is_custom_match,
       json_value(d, '$.attributes.shardId') ->> '$' AS attributes_shard_id,
       try_cast(regexp_extract(json_value(d, '$.attributes.season.number'), '^-?\d+$') AS BIGINT)
           AS attributes_season_number,
       try_cast(regexp_extract(json_value(d, '$.attributes.season.ranked'), '^[a-z]+$') AS BOOLEAN)
           AS attributes_season_ranked,
       CASE WHEN json_type(d, '$.relationships.assets.data') = 'ARRAY'
            THEN [(json_value(a, 'id') ->> '$') FOR a IN json_extract(d, '$.relationships.assets.data[*]')]
       END AS relationships_assets_data
FROM (SELECT match_id, body -> 'data' AS d FROM match_documents) WHERE json_type(d) = 'OBJECT'
