WITH deeds AS (
    SELECT match_id, attacker.name AS player_name, 'attack' AS deed, NULL AS amount
    FROM unique_events WHERE _T = 'LogPlayerAttack'
    UNION ALL SELECT match_id, attacker.name, 'dealt', damage
    FROM unique_events WHERE _T = 'LogPlayerTakeDamage' AND attacker.name IS DISTINCT FROM victim.name
    UNION ALL SELECT match_id, victim.name, 'taken', damage FROM unique_events WHERE _T = 'LogPlayerTakeDamage'
    UNION ALL SELECT match_id, killer.name, 'kill', NULL
    FROM unique_events WHERE _T = 'LogPlayerKill' AND killer.name IS DISTINCT FROM victim.name
    UNION ALL SELECT match_id, victim.name, 'death', NULL FROM unique_events WHERE _T = 'LogPlayerKill'
    UNION ALL SELECT match_id, "character".name, _T, rideDistance
    FROM unique_events WHERE _T IN ('LogItemPickup', 'LogItemDrop', 'LogPlayerPosition', 'LogVehicleLeave')
)
SELECT match_id, player_name, count(*) FILTER (WHERE deed = 'attack') AS attacks,
       coalesce(sum(amount) FILTER (WHERE deed = 'dealt' AND isfinite(amount)), 0) AS damage_dealt,
       coalesce(sum(amount) FILTER (WHERE deed = 'taken' AND isfinite(amount)), 0) AS damage_taken,
       count(*) FILTER (WHERE deed = 'kill') AS kills, count(*) FILTER (WHERE deed = 'death') AS deaths,
       count(*) FILTER (WHERE deed = 'LogItemPickup') AS pickups, count(*) FILTER (WHERE deed = 'LogItemDrop') AS drops,
       count(*) FILTER (WHERE deed = 'LogPlayerPosition') AS positions,
       coalesce(sum(amount) FILTER (WHERE deed = 'LogVehicleLeave' AND isfinite(amount)), 0) AS ride_distance
FROM deeds WHERE player_name IS NOT NULL GROUP BY ALL
