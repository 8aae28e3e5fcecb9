WITH RECURSIVE blows AS MATERIALIZED (
    SELECT match_id, event_seq, event_time, [attacker.name, victim.name] AS names, damage FROM unique_events
    WHERE _T = 'LogPlayerTakeDamage' AND event_time IS NOT NULL AND attacker.name <> victim.name
),
links AS MATERIALIZED (
    SELECT match_id, a.event_seq, b.event_seq AS other FROM blows a JOIN blows b USING (match_id)
    WHERE list_has_any(a.names, b.names) AND abs(epoch_us(a.event_time) - epoch_us(b.event_time)) <= 30000000
),
reached (match_id, event_seq, origin) AS (
    SELECT match_id, event_seq, event_seq FROM blows
    UNION SELECT match_id, other, origin FROM reached JOIN links USING (match_id, event_seq) WHERE origin < other
)
SELECT match_id, first_seq, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS hits,
       CAST(list_unique(flatten(list(names))) AS BIGINT) AS players,
       coalesce(sum(damage) FILTER (WHERE isfinite(damage)), 0) AS damage
FROM blows
JOIN (SELECT match_id, event_seq, min(origin) AS first_seq FROM reached GROUP BY ALL) USING (match_id, event_seq)
GROUP BY ALL
