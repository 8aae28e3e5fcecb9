SELECT *, rank() OVER (PARTITION BY game_mode ORDER BY wins DESC, kills DESC) AS rank
FROM (SELECT game_mode, account_id, count(*) AS appearances, count(*) FILTER (WHERE win_place = 1) AS wins,
             CAST(coalesce(sum(kills), 0) AS BIGINT) AS kills, avg(damage_dealt) AS mean_damage
      FROM human_players GROUP BY ALL)
