WITH states AS (
    SELECT match_id, event_seq, gameState.elapsedTime AS t, gameState.poisonGasWarningPosition.x AS x,
           gameState.poisonGasWarningPosition.y AS y, gameState.poisonGasWarningRadius AS radius
    FROM unique_events WHERE _T = 'LogGameStatePeriodic' AND isfinite(t + x + y + radius) AND radius > 0
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY t, event_seq) AS n,
           row_number() OVER (PARTITION BY match_id, x, y, radius ORDER BY t, event_seq) AS n_alike
    FROM states
)
SELECT match_id, CAST(row_number() OVER w AS INT) AS phase, min(t) AS first_time, max(t) AS last_time,
       count(*) AS states, x AS warning_zone_x, y AS warning_zone_y, radius AS warning_zone_radius,
       sqrt((x - lag(x) OVER w) ^ 2 + (y - lag(y) OVER w) ^ 2) / 100 AS shift_m
FROM numbered GROUP BY match_id, x, y, radius, n - n_alike WINDOW w AS (PARTITION BY match_id ORDER BY min(n))
