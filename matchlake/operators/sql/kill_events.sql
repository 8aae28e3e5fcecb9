SELECT match_id, event_seq, victim.name AS victim_name, killer.name AS killer_name,
       damageTypeCategory AS damage_type_category
FROM telemetry_events WHERE _T = 'LogPlayerKill'
