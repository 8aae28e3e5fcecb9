SELECT match_id, a.event_seq AS attack_seq, d.event_seq AS damage_seq, a.weapon.itemId AS weapon_id,
       d.victim.name AS victim_name, CASE WHEN isfinite(d.damage) THEN d.damage END AS damage
FROM unique_events a JOIN unique_events d USING (match_id, attackId)
WHERE a._T = 'LogPlayerAttack' AND d._T = 'LogPlayerTakeDamage' AND attackId >= 0
  AND d.event_time BETWEEN a.event_time AND a.event_time + INTERVAL 5 SECONDS
