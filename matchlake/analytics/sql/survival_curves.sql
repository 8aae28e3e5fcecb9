WITH per_minute AS (
    SELECT map_name, time_survived // 60 AS match_minute,
           CAST(sum(count(*)) OVER (PARTITION BY map_name ORDER BY match_minute DESC) AS BIGINT) AS at_risk,
           count(*) FILTER (WHERE death_type <> 'alive') AS deaths
    FROM match_players WHERE time_survived >= 0 GROUP BY map_name, match_minute
)
SELECT *, product(1 - deaths / at_risk) OVER (PARTITION BY map_name ORDER BY match_minute) AS survival FROM per_minute
