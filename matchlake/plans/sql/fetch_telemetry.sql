WITH last_answers AS (
    SELECT * FROM telemetry_responses QUALIFY download_id = max(download_id) OVER (PARTITION BY telemetry_url)
)
SELECT match_id,
       CASE WHEN telemetry_url IS NULL THEN 'no_url' WHEN l.body IS NOT NULL THEN 'saved'
            WHEN a.download_id IS NULL THEN 'no_answer' WHEN a.status = 200 THEN 'bad_json'
            WHEN a.status IS NULL THEN 'timeout' ELSE 'http_error' END AS outcome,
       coalesce(l.download_id, a.download_id) AS download_id,
       CASE WHEN l.body IS NULL THEN a.status ELSE 200 END AS status,
       CAST(json_array_length(l.body) AS BIGINT) AS element_count
FROM (SELECT match_id, nullif(telemetry_url, '') AS telemetry_url FROM stored_manifests)
LEFT JOIN latest_logs l USING (telemetry_url) LEFT JOIN last_answers a USING (telemetry_url)
