WITH items AS (
    SELECT match_id, count(*) FILTER (WHERE type = 'participant') AS participants,
           count(*) FILTER (WHERE type = 'roster') AS rosters, count(*) FILTER (WHERE type = 'asset') AS assets,
           first(json_value(item, '$.attributes.URL') ->> '$' ORDER BY "position")
               FILTER (WHERE type = 'asset' AND (json_value(item, '$.attributes.name') ->> '$') = 'telemetry')
                   AS telemetry_url
    FROM match_documents LEFT JOIN included_items USING (match_id) GROUP BY match_id
),
types AS (SELECT telemetry_url, event_type, count(*) AS n FROM logged_events GROUP BY ALL),
logs AS (
    SELECT telemetry_url, CAST(coalesce(sum(n), 0) AS BIGINT) AS event_count,
           coalesce(max(n) FILTER (WHERE event_type = 'LogPlayerKill'), 0) AS kills,
           first(event_type ORDER BY n DESC, event_type) FILTER (WHERE event_type IS NOT NULL) AS top_event_type
    FROM latest_logs LEFT JOIN types USING (telemetry_url) GROUP BY telemetry_url
)
SELECT sample_id, "position", match_id, participants, rosters, assets, telemetry_url, event_count, kills, top_event_type
FROM sample_entries LEFT JOIN items USING (match_id) LEFT JOIN logs USING (telemetry_url) WHERE "position" < 2
