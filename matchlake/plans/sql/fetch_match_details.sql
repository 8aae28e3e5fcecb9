WITH last_answers AS (SELECT * FROM match_responses QUALIFY response_id = max(response_id) OVER (PARTITION BY match_id))
SELECT match_id, shard,
       CASE WHEN d.body IS NOT NULL THEN 'ok' WHEN a.response_id IS NULL THEN 'no_answer'
            WHEN a.status = 200 THEN 'bad_json' WHEN a.status IS NULL THEN 'timeout' ELSE 'http_error' END AS outcome,
       coalesce(d.response_id, a.response_id) AS response_id,
       CASE WHEN d.body IS NULL THEN a.status ELSE 200 END AS status, strlen(d.body) AS body_bytes
FROM listed_matches LEFT JOIN match_documents d USING (match_id) LEFT JOIN last_answers a USING (match_id)
