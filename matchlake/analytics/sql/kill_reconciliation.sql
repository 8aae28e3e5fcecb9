WITH reported AS (
    SELECT match_id, name AS player_name, CAST(sum(kills) AS BIGINT) AS reported_kills FROM match_players GROUP BY ALL
),
counted AS (
    SELECT match_id, killer.name AS player_name, count(*) AS n FROM unique_events
    WHERE _T = 'LogPlayerKill' AND killer.name IS DISTINCT FROM victim.name GROUP BY ALL
)
SELECT match_id, player_name, reported_kills, coalesce(n, 0) AS logged_kills,
       CASE WHEN reported_kills IS NULL THEN 'unreported' WHEN logged_kills = reported_kills THEN 'equal'
            WHEN logged_kills < reported_kills THEN 'log_short' ELSE 'log_over' END AS verdict
FROM reported FULL JOIN counted USING (match_id, player_name)
WHERE player_name IS NOT NULL AND match_id IN (SELECT match_id FROM match_documents)
  AND match_id IN (SELECT match_id FROM telemetry_events)
