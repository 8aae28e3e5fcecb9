WITH shots AS (
    SELECT match_id, attacker.name AS player_name, event_time, weapon.itemId AS weapon_id,
           event_time > lag(event_time) OVER (PARTITION BY match_id, player_name ORDER BY event_time)
               + INTERVAL 15 SECONDS AS after_pause
    FROM unique_events WHERE _T = 'LogPlayerAttack' AND event_time IS NOT NULL AND player_name IS NOT NULL
)
SELECT match_id, player_name, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS attacks,
       count(DISTINCT weapon_id) AS weapons
FROM (SELECT *, count(*) FILTER (WHERE after_pause) OVER (PARTITION BY match_id, player_name ORDER BY event_time) AS n
      FROM shots)
GROUP BY match_id, player_name, n
