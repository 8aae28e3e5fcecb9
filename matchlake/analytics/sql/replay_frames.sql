WITH kept AS (FROM located_positions QUALIFY event_seq = max(event_seq) OVER (PARTITION BY match_id, player_name, t)),
gaps AS (
    SELECT *, lead(t) OVER w AS t2, lead(x) OVER w AS x2, lead(y) OVER w AS y2
    FROM kept WINDOW w AS (PARTITION BY match_id, player_name ORDER BY t)
)
SELECT match_id, player_name, CAST(t AS BIGINT) AS frame_time, x AS location_x, y AS location_y, true AS observed
FROM kept WHERE t % 10 = 0
UNION ALL
SELECT match_id, player_name, f, x + (x2 - x) * (f - t) / (t2 - t), y + (y2 - y) * (f - t) / (t2 - t), false
FROM (SELECT *, (CAST(floor(t / 10) AS BIGINT) + unnest(range(8))) * 10 AS f FROM gaps WHERE t2 - t <= 60)
WHERE f > t AND f < t2
