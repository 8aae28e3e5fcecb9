SELECT match_id, ingest_date,
       format('silver/silver_match_flow/{}/matches/{}/log_vehicle_ride.parquet', ingest_date, match_id) AS silver_path,
       format('bronze/{}/matches/{}/manifest.json', ingest_date, match_id) AS manifest_path, row_count
FROM stored_manifests JOIN stored_counts USING (match_id)
WHERE dataset = 'log_vehicle_ride'
  AND regexp_full_match(match_id, '[A-Za-z0-9_-]+') AND regexp_full_match(ingest_date, '[A-Za-z0-9_-]+')
