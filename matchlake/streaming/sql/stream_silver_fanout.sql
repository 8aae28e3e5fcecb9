SELECT match_id, dataset, download_id, row_count FROM stored_manifests JOIN logged_counts USING (telemetry_url)
