WITH kept AS (FROM located_positions QUALIFY event_seq = max(event_seq) OVER (PARTITION BY match_id, player_name, t)),
steps AS (
    SELECT match_id, player_name, sqrt((x - lag(x) OVER w) ^ 2 + (y - lag(y) OVER w) ^ 2) / 100 AS metres,
           metres / (t - lag(t) OVER w) AS speed
    FROM kept WINDOW w AS (PARTITION BY match_id, player_name ORDER BY t)
)
SELECT match_id, player_name, count(*) AS positions, count(*) FILTER (WHERE speed > 50) AS jumps,
       coalesce(sum(metres) FILTER (WHERE speed <= 50), 0) AS distance_m,
       max(speed) FILTER (WHERE speed <= 50) AS top_speed
FROM steps GROUP BY ALL
