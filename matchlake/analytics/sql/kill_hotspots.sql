WITH RECURSIVE hot AS MATERIALIZED (
    SELECT map_name, CAST(floor(victim.location.x / 10000) AS BIGINT) AS cell_x,
           CAST(floor(victim.location.y / 10000) AS BIGINT) AS cell_y, count(*) AS kills
    FROM mapped_events
    WHERE _T = 'LogPlayerKill' AND isfinite(victim.location.x) AND isfinite(victim.location.y) AND map_name IS NOT NULL
    GROUP BY 1, 2, 3 QUALIFY kills > avg(count(*)) OVER (PARTITION BY map_name)
),
reached AS (
    SELECT *, [cell_x, cell_y] AS origin FROM hot
    UNION SELECT h.*, origin FROM reached r JOIN hot h
    ON h.map_name = r.map_name AND abs(h.cell_x - r.cell_x) <= 1 AND abs(h.cell_y - r.cell_y) <= 1
)
SELECT map_name, cell_x, cell_y, kills,
       CAST(dense_rank() OVER (PARTITION BY map_name ORDER BY min(origin)) AS INT) AS hotspot,
       CAST(sum(kills) OVER (PARTITION BY map_name, min(origin)) AS BIGINT) AS hotspot_kills
FROM reached GROUP BY map_name, cell_x, cell_y, kills
