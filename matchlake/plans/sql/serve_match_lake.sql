WITH served AS (
    SELECT match_id, dataset, count(*) AS row_count,
           max(IF(dataset IN ('player_positions', 'game_state'), TIMESTAMP '2024-02-01', event_time)) AS last_at
    FROM event_rows JOIN dataset_tags ON _T = tag GROUP BY match_id, dataset
)
SELECT match_id, dataset, coalesce(nullif(ingest_date, ''), '2024-02-01') AS ingest_date,
       IF(match_id IN (SELECT match_id FROM telemetry_events), 'loaded', 'missing_source') AS outcome,
       coalesce(row_count, 0) AS row_count, last_at
FROM (SELECT match_id, ingest_date, dataset FROM stored_manifests, dataset_tags) LEFT JOIN served USING (match_id, dataset)
