SELECT damageCauserName AS damage_causer_name,
       CAST(floor(sqrt((a.x - v.x) ^ 2 + (a.y - v.y) ^ 2 + (a.z - v.z) ^ 2) / 100 / 25) * 25 AS BIGINT) AS range_from_m,
       count(*) AS hits, avg(damage) AS mean_damage, median(damage) AS median_damage,
       count(*) FILTER (WHERE damageReason = 'HeadShot') / count(*) AS headshot_share
FROM (SELECT *, attacker.location AS a, victim.location AS v FROM unique_events WHERE _T = 'LogPlayerTakeDamage')
WHERE isfinite(damage + a.x + a.y + a.z + v.x + v.y + v.z) GROUP BY ALL
