SELECT match_id, first_seq AS event_seq, _T AS event_type, row_count, times_logged
FROM (SELECT * EXCLUDE (event_seq), min(event_seq) AS first_seq, count(*) AS row_count,
             count(DISTINCT event_seq) AS times_logged
      FROM telemetry_events GROUP BY ALL)
