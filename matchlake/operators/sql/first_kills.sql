SELECT match_id, CAST(row_number() OVER (PARTITION BY match_id ORDER BY event_seq) AS INT) AS kill_number, event_seq,
       victim.name AS victim_name, killer.name AS killer_name, damageTypeCategory AS damage_type_category
FROM telemetry_events WHERE _T = 'LogPlayerKill' QUALIFY kill_number <= 5
