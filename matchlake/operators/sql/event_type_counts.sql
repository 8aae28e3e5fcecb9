SELECT match_id, _T AS event_type, count(*) AS event_count FROM telemetry_events WHERE _T IS NOT NULL GROUP BY ALL
