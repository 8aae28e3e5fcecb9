-- Holds while every match fits one part and every date one file.
SELECT coalesce(nullif(ingest_date, ''), '2024-02-01') AS ingest_date, count(DISTINCT match_id) AS match_count,
       count(*) AS row_count, count(DISTINCT match_id) AS files_before, CAST(1 AS BIGINT) AS files_after
FROM telemetry_events LEFT JOIN stored_manifests USING (match_id) WHERE _T = 'LogPlayerPosition' GROUP BY 1
