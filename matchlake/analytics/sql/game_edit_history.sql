SELECT id, record_id, updated_at, lag(record_id) OVER w AS previous_record_id,
       [field FOR field IN [
           CASE WHEN name IS DISTINCT FROM lag(name, 1, name) OVER w THEN 'name' END,
           CASE WHEN summary IS DISTINCT FROM lag(summary, 1, summary) OVER w THEN 'summary' END,
           CASE WHEN platforms IS DISTINCT FROM lag(platforms, 1, platforms) OVER w THEN 'platforms' END,
           CASE WHEN game_engines IS DISTINCT FROM lag(game_engines, 1, game_engines) OVER w THEN 'game_engines' END
       ] IF field IS NOT NULL] AS changed
FROM game_records
WINDOW w AS (PARTITION BY id ORDER BY updated_at NULLS FIRST, record_id)
QUALIFY previous_record_id IS NULL OR len(changed) > 0
