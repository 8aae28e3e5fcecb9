SELECT match_id, dataset, '2024-02-01' AS ingest_date,
       CASE WHEN s.row_count >= 0 THEN 'stored' WHEN l.row_count >= 0 THEN 'downloaded' ELSE 'failed' END AS source,
       coalesce(s.row_count, l.row_count) AS row_count
FROM (SELECT match_id, telemetry_url, dataset FROM stored_manifests, dataset_tags)
LEFT JOIN stored_counts s USING (match_id, dataset) LEFT JOIN logged_counts l USING (telemetry_url, dataset)
