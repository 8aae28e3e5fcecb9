SELECT map_name, time_bucket(INTERVAL 5 MINUTES, event_time) - to_minutes(back) AS window_start, count(*) AS row_count,
       count(*) FILTER (WHERE _T = 'LogPlayerAttack') AS attacks, count(*) FILTER (WHERE _T = 'LogPlayerKill') AS kills
FROM event_rows LEFT JOIN stored_manifests USING (match_id), (VALUES (0), (5)) starts (back)
WHERE event_time IS NOT NULL GROUP BY ALL
