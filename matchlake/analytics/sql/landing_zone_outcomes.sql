WITH landings AS (
    SELECT match_id, map_name, "character".name AS name, "character".zone[1] AS "zone", event_time AS landed_at
    FROM mapped_events WHERE _T = 'LogPlayerPosition' AND name IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id, name ORDER BY event_time, event_seq) = 1
)
SELECT map_name, "zone", count(DISTINCT (l.match_id, name)) AS landings,
       count(DISTINCT (l.match_id, name)) FILTER (WHERE _T = 'LogPlayerKill') AS early_deaths,
       count(*) FILTER (WHERE _T = 'LogItemPickup') AS early_pickups
FROM landings l LEFT JOIN unique_events e
  ON e.match_id = l.match_id AND event_time BETWEEN landed_at AND landed_at + INTERVAL 120 SECONDS
 AND name = CASE _T WHEN 'LogPlayerKill' THEN victim.name WHEN 'LogItemPickup' THEN "character".name END
GROUP BY ALL
