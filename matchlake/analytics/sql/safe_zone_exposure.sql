WITH states AS (
    SELECT match_id, event_seq, gameState.elapsedTime AS since, gameState.safetyZonePosition.x AS cx,
           gameState.safetyZonePosition.y AS cy, gameState.safetyZoneRadius AS radius
    FROM unique_events WHERE _T = 'LogGameStatePeriodic' AND isfinite(since + cx + cy + radius)
),
measured AS (
    SELECT p.match_id, player_name, sqrt((x - cx) ^ 2 + (y - cy) ^ 2) - radius AS beyond
    FROM located_positions p LEFT JOIN states s ON s.match_id = p.match_id AND since <= t
    QUALIFY row_number() OVER (PARTITION BY p.match_id, p.event_seq ORDER BY since DESC, s.event_seq DESC) = 1
)
SELECT match_id, player_name, count(*) AS positions, count(beyond) AS with_circle,
       count(*) FILTER (WHERE beyond > 0) AS outside_circle, max(beyond) FILTER (WHERE beyond > 0) / 100 AS farthest_m
FROM measured GROUP BY ALL
