SELECT match_id, telemetry_url, '2024-02-01' AS ingest_date,
       CASE WHEN match_id IN (SELECT match_id FROM stored_manifests)
            THEN 'updated' ELSE 'inserted' END AS manifest_action,
       CASE WHEN s.n IS NOT NULL THEN 'stored' WHEN l.n IS NOT NULL THEN 'downloaded' ELSE 'failed' END AS source,
       CAST(coalesce(s.n, l.n, 0) AS BIGINT) AS served_rows
FROM listed_matches JOIN telemetry_urls USING (match_id)
LEFT JOIN (SELECT match_id, sum(row_count) AS n FROM stored_counts GROUP BY ALL) s USING (match_id)
LEFT JOIN (SELECT telemetry_url, sum(row_count) AS n FROM logged_counts GROUP BY ALL) l USING (telemetry_url)
WHERE telemetry_url <> ''
