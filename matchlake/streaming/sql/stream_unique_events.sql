SELECT match_id, event_seq, _T AS event_type, event_time, CAST(event_time AS DATE) AS event_date FROM unique_events
