WITH roles AS (
    SELECT match_id, "character".name AS player_name, 'seen' AS role FROM unique_events WHERE _T = 'LogPlayerPosition'
    UNION ALL SELECT match_id, victim.name, 'victim' FROM unique_events WHERE _T = 'LogPlayerKill'
    UNION ALL SELECT match_id, killer.name, 'killer'
    FROM unique_events WHERE _T = 'LogPlayerKill' AND killer.name IS DISTINCT FROM victim.name
),
latest AS (
    SELECT match_id, "character".name AS player_name, elapsedTime AS elapsed_time, "character" AS c
    FROM unique_events WHERE _T = 'LogPlayerPosition' AND isfinite(elapsedTime)
    QUALIFY row_number() OVER (PARTITION BY match_id, player_name ORDER BY elapsedTime DESC, event_seq DESC) = 1
)
SELECT match_id, player_name, elapsed_time, CASE WHEN isfinite(c.location.x) THEN c.location.x END AS location_x,
       CASE WHEN isfinite(c.location.y) THEN c.location.y END AS location_y,
       CASE WHEN isfinite(c.health) THEN c.health END AS health,
       count(*) FILTER (WHERE role = 'killer') AS kills, count(*) FILTER (WHERE role = 'victim') AS deaths
FROM roles LEFT JOIN latest USING (match_id, player_name) WHERE player_name IS NOT NULL GROUP BY ALL
