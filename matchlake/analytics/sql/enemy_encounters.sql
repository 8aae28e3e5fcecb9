SELECT match_id, a.player_name AS player_a, b.player_name AS player_b, count(*) AS contacts,
       min(least(a.t, b.t)) AS first_time, min(sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2)) / 100 AS closest_m
FROM located_positions a JOIN located_positions b USING (match_id)
WHERE a.player_name < b.player_name AND a.team <> b.team AND abs(a.t - b.t) <= 10
  AND sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) <= 5000
GROUP BY ALL
