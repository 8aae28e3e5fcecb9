WITH named AS (
    SELECT match_id, player_id AS account_id, name AS player_name, created_at
    FROM participant_items JOIN match_facts USING (match_id)
    WHERE player_id <> '' AND NOT starts_with(player_id, 'ai.') AND name <> '' AND created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id, player_id ORDER BY "position") = 1
),
marked AS (
    SELECT *, player_name IS DISTINCT FROM lag(player_name) OVER (PARTITION BY account_id ORDER BY created_at, match_id) AS is_new
    FROM named
),
runs AS (
    SELECT account_id, version, player_name, min(created_at) AS valid_from, count(*) AS matches
    FROM (SELECT *, CAST(count(*) FILTER (is_new) OVER (PARTITION BY account_id ORDER BY created_at, match_id) AS INT) AS version
          FROM marked)
    GROUP BY ALL
)
SELECT account_id, version, player_name, valid_from,
       lead(valid_from) OVER (PARTITION BY account_id ORDER BY version) AS valid_to, matches
FROM runs
