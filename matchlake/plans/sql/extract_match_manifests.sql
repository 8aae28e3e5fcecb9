SELECT match_id,
       CASE WHEN f.match_id IS NULL THEN 'no_document'
            WHEN telemetry_url <> '' THEN 'written' ELSE 'no_url' END AS outcome,
       telemetry_url, map_name, game_mode
FROM listed_matches LEFT JOIN match_facts f USING (match_id) LEFT JOIN telemetry_urls USING (match_id)
