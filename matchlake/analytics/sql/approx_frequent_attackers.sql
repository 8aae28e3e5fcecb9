SELECT attacker.accountId AS account_id, count(*) AS attacks, CAST(sum(count(*)) OVER () AS BIGINT) AS total_attacks
FROM telemetry_events WHERE _T = 'LogPlayerAttack' AND account_id IS NOT NULL
GROUP BY account_id QUALIFY attacks * 500 >= total_attacks
