WITH served AS (
    SELECT dataset, match_id,
           CASE WHEN dataset IN ('player_positions', 'game_state') THEN TIMESTAMP '2024-02-01' ELSE event_time END AS t,
           CASE dataset WHEN 'game_state' THEN [] WHEN 'log_player_attack' THEN [attacker.zone]
                WHEN 'log_player_take_damage' THEN [attacker.zone, victim.zone] ELSE ["character".zone] END AS zones
    FROM event_rows JOIN dataset_tags ON _T = tag
)
SELECT dataset, match_id, '2024-02-01' AS ingest_date, count(*) AS row_count,
       CAST(sum(len([z FOR z IN zones IF len(z) > 0])) AS BIGINT) AS zone_values, min(t) AS first_at, max(t) AS last_at
FROM served GROUP BY ALL
