SELECT match_id, dataset, l.row_count IS NOT NULL AS replaced, s.row_count AS rows_before,
       coalesce(l.row_count, s.row_count) AS rows_after
FROM stored_counts s LEFT JOIN stored_manifests USING (match_id)
LEFT JOIN logged_counts l USING (telemetry_url, dataset)
