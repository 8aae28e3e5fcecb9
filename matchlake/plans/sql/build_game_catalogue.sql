-- Patching an empty object with an entry leaves out the entry's null fields.
SELECT id, name, summary, updated_at,
       CAST(to_json([json_merge_patch('{}', to_json(entry)) FOR entry IN platforms]) AS VARCHAR) AS platforms_json,
       CAST(to_json([json_merge_patch('{}', to_json(entry)) FOR entry IN game_engines]) AS VARCHAR) AS game_engines_json
FROM game_records
