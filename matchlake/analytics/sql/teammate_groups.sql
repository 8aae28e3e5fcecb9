WITH RECURSIVE members AS (
    SELECT r.match_id, r."position", account_id
    FROM roster_items r JOIN human_players p ON p.match_id = r.match_id AND list_contains(participants_data, p.id)
),
links AS MATERIALIZED (
    SELECT DISTINCT a.account_id, b.account_id AS mate FROM members a JOIN members b USING (match_id, "position")
),
reached (account_id, origin) AS (
    SELECT account_id, account_id FROM human_players
    UNION SELECT mate, origin FROM reached JOIN links USING (account_id) WHERE origin < mate
)
SELECT account_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY account_id
