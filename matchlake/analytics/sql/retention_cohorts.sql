WITH weeks AS (
    SELECT account_id, CAST(date_trunc('week', created_at) AS DATE) AS monday,
           min(monday) OVER (PARTITION BY account_id) AS cohort_week
    FROM human_players WHERE created_at IS NOT NULL
),
active AS (
    SELECT cohort_week, CAST((monday - cohort_week) // 7 AS INT) AS week_offset,
           count(DISTINCT account_id) AS active_accounts
    FROM weeks GROUP BY ALL
)
SELECT a.*, c.active_accounts AS cohort_size, a.active_accounts / c.active_accounts AS retention
FROM active a JOIN active c ON c.cohort_week = a.cohort_week AND c.week_offset = 0
