SELECT match_id, telemetry_url, '2024-02-01' AS ingest_date, TIMESTAMP '2024-02-01' AS extracted_at,
       moment AS match_created_at, map_name, game_mode, body AS raw_manifest, TIMESTAMP '2024-02-01' AS ingested_at
FROM winning_manifests LEFT JOIN times ON created_text = text
UNION ALL
SELECT match_id, telemetry_url, ingest_date, make_timestamp(epoch_us(extracted_at)),
       make_timestamp(epoch_us(match_created_at)), map_name, game_mode, raw_manifest,
       make_timestamp(epoch_us(ingested_at))
FROM stored_manifests WHERE match_id NOT IN (SELECT match_id FROM winning_manifests)
