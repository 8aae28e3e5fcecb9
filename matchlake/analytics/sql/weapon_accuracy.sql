WITH attacks AS (
    SELECT match_id, attackId, first(weapon.itemId ORDER BY event_seq) AS weapon_id
    FROM unique_events WHERE _T = 'LogPlayerAttack' AND attackId >= 0 GROUP BY ALL
),
landed AS (
    SELECT match_id, attackId, count(*) AS n, sum(damage) FILTER (WHERE isfinite(damage)) AS damage
    FROM unique_events WHERE _T = 'LogPlayerTakeDamage' GROUP BY ALL
)
SELECT weapon_id, count(*) AS attacks, count(n) AS attacks_hit, CAST(coalesce(sum(n), 0) AS BIGINT) AS hits,
       count(n) / count(*) AS accuracy, coalesce(sum(damage), 0) AS total_damage
FROM attacks LEFT JOIN landed USING (match_id, attackId) GROUP BY ALL
