WITH stages AS (
    SELECT shard, CAST(make_timestamp(epoch_us(fetched_at)) AS DATE) AS listed_on,
           match_id IN (SELECT match_id FROM match_documents) AS d,
           match_id IN (SELECT match_id FROM stored_manifests) AS m,
           match_id IN (SELECT match_id FROM telemetry_events) AS e
    FROM sample_entries WHERE match_id <> ''
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at, sample_id) = 1
)
SELECT shard, listed_on, count(*) AS listed, count(*) FILTER (WHERE d) AS with_document,
       count(*) FILTER (WHERE m) AS with_manifest, count(*) FILTER (WHERE e) AS with_events,
       count(*) FILTER (WHERE d AND m AND e) AS complete
FROM stages GROUP BY ALL
