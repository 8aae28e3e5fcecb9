SELECT match_id, CAST(row_number() OVER (PARTITION BY match_id ORDER BY count(*) DESC, _T) AS INT) AS rank,
       _T AS event_type, count(*) AS event_count
FROM telemetry_events WHERE _T IS NOT NULL GROUP BY match_id, _T QUALIFY rank <= 10
