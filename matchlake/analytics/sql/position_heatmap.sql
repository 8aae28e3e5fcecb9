SELECT map_name, CAST(floor(x / 10000) AS BIGINT) AS cell_x, CAST(floor(y / 10000) AS BIGINT) AS cell_y,
       count(*) AS positions, count(DISTINCT match_id) AS match_count, count(DISTINCT "character".accountId) AS accounts
FROM (SELECT *, "character".location.x AS x, "character".location.y AS y FROM mapped_events)
WHERE _T = 'LogPlayerPosition' AND isfinite(x) AND isfinite(y) GROUP BY ALL
