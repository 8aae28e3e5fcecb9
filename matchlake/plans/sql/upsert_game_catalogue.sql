SELECT id, record_id, name, summary, updated_at, [entry.id FOR entry IN platforms] AS platform_ids,
       [entry.id FOR entry IN game_engines] AS engine_ids
FROM game_records QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, record_id DESC) = 1
