WITH visits AS (
    SELECT map_name, lag("character".zone[1]) OVER w AS from_zone, "character".zone[1] AS to_zone,
           elapsedTime - lag(elapsedTime) OVER w AS seconds
    FROM mapped_events
    WHERE _T = 'LogPlayerPosition' AND "character".name IS NOT NULL AND isfinite(elapsedTime) AND to_zone <> ''
    WINDOW w AS (PARTITION BY match_id, "character".name ORDER BY elapsedTime, event_seq)
)
SELECT map_name, from_zone, to_zone, count(*) AS moves, avg(seconds) AS mean_seconds,
       count(*) / sum(count(*)) OVER (PARTITION BY map_name, from_zone) AS share
FROM visits WHERE from_zone <> to_zone GROUP BY map_name, from_zone, to_zone
