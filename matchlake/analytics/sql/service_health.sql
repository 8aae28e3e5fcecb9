WITH answers AS (
    SELECT 'samples' AS endpoint, 'OBJECT' AS wanted, fetched_at, status, body FROM sample_responses
    UNION ALL SELECT 'documents', 'OBJECT', fetched_at, status, body FROM match_responses
    UNION ALL SELECT 'logs', 'ARRAY', fetched_at, status, body FROM telemetry_responses
)
SELECT endpoint, CAST(make_timestamp(epoch_us(fetched_at)) AS DATE) AS fetched_on, count(*) AS requests,
       count(*) FILTER (WHERE status = 200 AND whole) AS usable,
       count(*) FILTER (WHERE status = 200 AND whole IS NOT TRUE) AS broken,
       count(*) FILTER (WHERE status = 429) AS throttled,
       count(*) FILTER (WHERE status NOT IN (200, 429)) AS refused,
       count(*) FILTER (WHERE status IS NULL) AS timeouts,
       CAST(coalesce(sum(strlen(body)), 0) AS BIGINT) AS body_bytes
FROM (SELECT *, CASE WHEN json_valid(body) THEN json_type(body) END = wanted AS whole FROM answers)
GROUP BY ALL
