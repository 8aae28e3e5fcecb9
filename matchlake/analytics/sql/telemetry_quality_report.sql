WITH ordered AS (
    SELECT *, "character".location AS place, max(event_time) OVER (PARTITION BY match_id ORDER BY event_seq) AS latest
    FROM unique_events
)
SELECT match_id, row_count, row_count - count(*) AS repeated_rows,
       count(*) FILTER (WHERE coalesce(_T, '') = '') AS untagged, count(*) - count(event_time) AS bad_times,
       count(*) FILTER (WHERE event_time < latest) AS late_events,
       count(*) FILTER (WHERE _T = 'LogPlayerPosition' AND isfinite(place.x + place.y + place.z) IS NOT TRUE)
           AS bad_positions,
       match_id IN (SELECT match_id FROM stored_manifests) AS has_manifest
FROM ordered JOIN (SELECT match_id, count(*) AS row_count FROM telemetry_events GROUP BY ALL) USING (match_id)
GROUP BY match_id, row_count
