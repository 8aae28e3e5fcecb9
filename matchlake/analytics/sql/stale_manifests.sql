SELECT * FROM (
    SELECT match_id, unnest(['telemetry_url', 'map_name', 'game_mode']) AS field,
           unnest([s.telemetry_url, s.map_name, s.game_mode]) AS stored_value,
           unnest([u.telemetry_url, f.map_name, f.game_mode]) AS latest_value
    FROM stored_manifests s JOIN telemetry_urls u USING (match_id) JOIN match_facts f USING (match_id)
    WHERE u.telemetry_url <> ''
)
WHERE stored_value IS DISTINCT FROM latest_value
