SELECT CAST(3 - grouping(map_name) - grouping(game_mode) - grouping(damageTypeCategory) AS INT) AS depth,
       map_name, game_mode, damageTypeCategory AS damage_type_category, count(*) AS hits, sum(damage) AS total_damage,
       coalesce(sum(damage) FILTER (WHERE attacker.teamId = victim.teamId AND attacker.name <> victim.name), 0)
           AS friendly_damage,
       count(DISTINCT victim.accountId) AS victims
FROM mapped_events WHERE _T = 'LogPlayerTakeDamage' AND isfinite(damage)
GROUP BY ROLLUP (map_name, game_mode, damageTypeCategory) HAVING count(*) > 0
