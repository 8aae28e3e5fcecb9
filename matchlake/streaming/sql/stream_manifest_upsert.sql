SELECT match_id, telemetry_url, map_name, game_mode,
       strftime(make_timestamp(epoch_us(written_at)), '%Y-%m-%d') AS ingest_date, file_id, files_seen
FROM winning_manifests
UNION ALL
SELECT match_id, telemetry_url, map_name, game_mode, ingest_date, NULL, 0
FROM stored_manifests WHERE match_id NOT IN (SELECT match_id FROM winning_manifests)
