WITH games AS (
    FROM game_records
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, record_id DESC) = 1
),
entries AS (
    SELECT id AS game, 'platform' AS kind, unnest(platforms) AS entry FROM games
    UNION ALL SELECT id, 'engine', unnest(game_engines) FROM games
),
spellings AS (
    SELECT kind, id, first(name ORDER BY n DESC, name) AS name
    FROM (SELECT kind, entry.id AS id, entry.name AS name, count(*) AS n FROM entries GROUP BY ALL)
    WHERE name IS NOT NULL GROUP BY ALL
),
uses AS (
    SELECT DISTINCT game, e.kind, entry.id AS id, s.name
    FROM entries e LEFT JOIN spellings s ON s.kind = e.kind AND s.id = entry.id WHERE entry.id IS NOT NULL
),
pairs AS (
    SELECT p.id AS platform_id, e.id AS engine_id, p.name AS platform_name, e.name AS engine_name,
           count(DISTINCT g.id) OVER (PARTITION BY p.id) AS on_platform
    FROM games g LEFT JOIN uses p ON p.game = g.id AND p.kind = 'platform'
                 LEFT JOIN uses e ON e.game = g.id AND e.kind = 'engine'
)
SELECT * EXCLUDE (on_platform), count(*) AS games, count(*) / max(on_platform) AS platform_share FROM pairs GROUP BY ALL
