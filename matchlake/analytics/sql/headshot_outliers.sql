WITH accounts AS (
    SELECT attacker.accountId AS account_id, count(*) AS hits,
           count(*) FILTER (WHERE damageReason = 'HeadShot') AS headshots,
           count(*) FILTER (WHERE isThroughPenetrableWall) AS wall_hits
    FROM unique_events WHERE _T = 'LogPlayerTakeDamage' AND account_id IS NOT NULL GROUP BY ALL
)
SELECT accounts.*, (headshots - hits * p) / nullif(sqrt(hits * p * (1 - p)), 0) AS z_score,
       coalesce(z_score > 3, false) AS flagged
FROM accounts, (SELECT sum(headshots) / sum(hits) AS p FROM accounts) WHERE hits >= 20
