SELECT k.match_id, k.event_seq AS kill_seq, d.attacker.name AS assistant_name, k.victim.name AS victim_name,
       count(*) AS hits, sum(d.damage) AS damage
FROM unique_events k JOIN unique_events d ON d.match_id = k.match_id AND d.victim.name = k.victim.name
WHERE k._T = 'LogPlayerKill' AND d._T = 'LogPlayerTakeDamage' AND isfinite(d.damage) AND d.damage > 0
  AND d.event_time BETWEEN k.event_time - INTERVAL 30 SECONDS AND k.event_time
  AND d.attacker.name <> k.victim.name AND d.attacker.name IS DISTINCT FROM k.killer.name
GROUP BY ALL
