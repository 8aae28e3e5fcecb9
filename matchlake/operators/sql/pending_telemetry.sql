SELECT match_id, telemetry_url, ingest_date FROM stored_manifests
WHERE telemetry_url <> '' AND match_id NOT IN (SELECT match_id FROM telemetry_events)
