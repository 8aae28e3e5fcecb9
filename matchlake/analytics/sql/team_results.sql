WITH teams AS (
    FROM roster_items WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY match_id, id ORDER BY "position") = 1
)
SELECT t.match_id, t.id AS roster_id, rank AS team_rank, won,
       coalesce(list_unique(participants_data), 0)::BIGINT AS members,
       count(p.id) AS members_found, CAST(coalesce(sum(kills), 0) AS BIGINT) AS kills,
       coalesce(sum(p.damage_dealt), 0) AS damage_dealt,
       first(name ORDER BY p.damage_dealt DESC, name) FILTER (WHERE name IS NOT NULL AND p.damage_dealt IS NOT NULL)
           AS top_player
FROM teams t LEFT JOIN match_players p ON p.match_id = t.match_id AND list_contains(participants_data, p.id)
GROUP BY ALL
