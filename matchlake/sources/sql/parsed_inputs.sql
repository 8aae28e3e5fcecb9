-- The input tables with their JSON, times and zone lists read. Timestamps are UTC without a zone.
-- json_value gives the JSON text of a scalar, quotes included, so a value of the wrong type ends up null.
WITH
time_texts AS (
    SELECT _D AS text FROM telemetry_events
    UNION SELECT CASE WHEN json_valid(body) THEN json_value(body, '$.data.attributes.createdAt') ->> '$' END
        FROM match_responses
    UNION SELECT CASE WHEN json_valid(body) THEN json_value(body, '$.match_created_at') ->> '$' END FROM manifest_files
),
times AS (
    SELECT text, make_timestamp(epoch_us(try_cast(CASE
        WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN text || 'T00:00:00Z'
        WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?') THEN text || 'Z'
        WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)') THEN text
    END AS TIMESTAMPTZ))) AS moment
    FROM time_texts
),
event_rows AS (SELECT e.*, moment AS event_time FROM telemetry_events e LEFT JOIN times ON _D = text),
unique_events AS (SELECT DISTINCT ON (match_id, event_seq) * FROM event_rows),
mapped_events AS (SELECT e.*, map_name, game_mode FROM unique_events e LEFT JOIN stored_manifests USING (match_id)),
located_positions AS (
    SELECT match_id, event_seq, "character".name AS player_name, "character".teamId AS team, elapsedTime AS t,
           "character".location.x AS x, "character".location.y AS y
    FROM unique_events
    WHERE _T = 'LogPlayerPosition' AND player_name IS NOT NULL AND isfinite(t) AND isfinite(x) AND isfinite(y)
),
zone_texts AS (
    SELECT places, '[' || array_to_string([
        CASE WHEN place IS NULL THEN 'null' ELSE '"' || array_to_string([
            CASE WHEN unicode(c) < 127 THEN CAST(to_json(c) AS VARCHAR)[2:-2]
                 WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
                 ELSE printf('\u%04x\u%04x', 55296 + (unicode(c) - 65536) // 1024, 56320 + unicode(c) % 1024)
            END FOR c IN regexp_extract_all(place, '(?s).')], '') || '"'
        END FOR place IN places], ', ') || ']' AS text
    FROM (SELECT DISTINCT unnest(["character".zone, attacker.zone, victim.zone]) AS places FROM telemetry_events)
    WHERE len(places) > 0
),
dataset_tags (dataset, tag) AS (VALUES
    ('player_positions', 'LogPlayerPosition'), ('game_state', 'LogGameStatePeriodic'),
    ('log_item_pickup', 'LogItemPickup'), ('log_item_drop', 'LogItemDrop'),
    ('log_vehicle_ride', 'LogVehicleRide'), ('log_vehicle_leave', 'LogVehicleLeave'),
    ('log_player_attack', 'LogPlayerAttack'), ('log_player_take_damage', 'LogPlayerTakeDamage')
),
stored_counts AS (
    SELECT match_id, dataset, count(*) FILTER (WHERE _T = tag) AS row_count
    FROM telemetry_events, dataset_tags GROUP BY ALL
),
sample_entries AS (
    SELECT sample_id, shard, fetched_at, CAST(generate_subscripts(entries, 1) - 1 AS INT) AS "position",
           json_value(unnest(entries), 'type') ->> '$' AS type, json_value(unnest(entries), 'id') ->> '$' AS match_id
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body -> '$.data.relationships.matches.data[*]' END AS entries
          FROM sample_responses WHERE status = 200)
),
listed_matches AS (
    SELECT match_id, arg_min(shard, sample_id) AS shard FROM sample_entries WHERE match_id <> '' GROUP BY ALL
),
match_documents AS (
    SELECT match_id, max(response_id) AS response_id, arg_max(body, response_id) AS body
    FROM match_responses WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'
    GROUP BY ALL
),
included_items AS (
    SELECT *, json_value(item, 'type') ->> '$' AS type, json_value(item, 'id') ->> '$' AS id
    FROM (SELECT match_id, CAST(generate_subscripts(items, 1) - 1 AS INT) AS "position", unnest(items) AS item
          FROM (SELECT match_id, body -> '$.included[*]' AS items FROM match_documents))
),
telemetry_urls AS (
    SELECT match_id, first(json_value(item, '$.attributes.URL') ->> '$' ORDER BY "position") AS telemetry_url
    FROM included_items WHERE (json_value(item, '$.attributes.name') ->> '$') = 'telemetry' GROUP BY ALL
),
participant_items AS (
    SELECT match_id, "position", id, json_value(item, '$.attributes.shardId') ->> '$' AS shard_id,
           json_value(stats, 'name') ->> '$' AS name, json_value(stats, 'playerId') ->> '$' AS player_id,
           try_cast(regexp_extract(json_value(stats, 'kills'), '^-?\d+$') AS BIGINT) AS kills,
           try_cast(regexp_extract(json_value(stats, 'headshotKills'), '^-?\d+$') AS BIGINT) AS headshot_kills,
           try_cast(json_value(stats, 'damageDealt')::VARCHAR AS DOUBLE) AS damage_dealt,
           try_cast(regexp_extract(json_value(stats, 'timeSurvived'), '^-?\d+$') AS BIGINT) AS time_survived,
           try_cast(json_value(stats, 'walkDistance')::VARCHAR AS DOUBLE) AS walk_distance,
           try_cast(json_value(stats, 'rideDistance')::VARCHAR AS DOUBLE) AS ride_distance,
           try_cast(regexp_extract(json_value(stats, 'winPlace'), '^-?\d+$') AS BIGINT) AS win_place,
           json_value(stats, 'deathType') ->> '$' AS death_type
    FROM (SELECT *, item -> '$.attributes.stats' AS stats FROM included_items WHERE type = 'participant')
),
match_facts AS (
    SELECT match_id, json_value(body, '$.data.attributes.mapName') ->> '$' AS map_name,
           json_value(body, '$.data.attributes.gameMode') ->> '$' AS game_mode, moment AS created_at
    FROM match_documents LEFT JOIN times ON (json_value(body, '$.data.attributes.createdAt') ->> '$') = text
),
match_players AS (
    SELECT * FROM participant_items JOIN match_facts USING (match_id) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id, id ORDER BY "position") = 1
),
human_players AS (SELECT *, player_id AS account_id FROM match_players WHERE NOT starts_with(player_id, 'ai.')),
roster_items AS (
    SELECT match_id, "position", id, json_value(item, '$.attributes.shardId') ->> '$' AS shard_id,
           try_cast(regexp_extract(json_value(item, '$.attributes.won'), '^[a-z]+$') AS BOOLEAN) AS won,
           try_cast(regexp_extract(json_value(item, '$.attributes.stats.rank'), '^-?\d+$') AS BIGINT) AS rank,
           try_cast(regexp_extract(json_value(item, '$.attributes.stats.teamId'), '^-?\d+$') AS BIGINT) AS team_id,
           CASE WHEN json_type(item, '$.relationships.team.data') NOT IN ('OBJECT', 'ARRAY')
                THEN json_value(item, '$.relationships.team.data') ->> '$' END AS team_data,
           CASE WHEN json_type(item, '$.relationships.participants.data') = 'ARRAY'
                THEN [(json_value(m, 'id') ->> '$') FOR m IN json_extract(item, '$.relationships.participants.data[*]')]
           END AS participants_data
    FROM included_items WHERE type = 'roster'
),
latest_logs AS (
    SELECT telemetry_url, max(download_id) AS download_id, arg_max(fetched_at, download_id) AS fetched_at,
           arg_max(body, download_id) AS body
    FROM telemetry_responses WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) END = 'ARRAY'
    GROUP BY ALL
),
logged_events AS (
    SELECT *, json_value(element, '_T') ->> '$' AS event_type
    FROM (SELECT telemetry_url, fetched_at, unnest(json_extract(body, '$[*]')) AS element FROM latest_logs)
    WHERE json_type(element) = 'OBJECT'
),
logged_counts AS (
    SELECT l.telemetry_url, download_id, dataset, count(event_type) AS row_count
    FROM (SELECT telemetry_url, download_id, dataset, tag FROM latest_logs, dataset_tags) l
    LEFT JOIN logged_events e ON e.telemetry_url = l.telemetry_url AND event_type = tag
    GROUP BY ALL
),
labelled_manifests AS (
    SELECT file_id, written_at, body, json_value(fields, 'match_id') ->> '$' AS match_id,
           json_value(fields, 'telemetry_url') ->> '$' AS telemetry_url,
           json_value(fields, 'map_name') ->> '$' AS map_name, json_value(fields, 'game_mode') ->> '$' AS game_mode,
           json_value(fields, 'match_created_at') ->> '$' AS created_text,
           CASE WHEN fields IS NULL THEN 'unreadable' WHEN coalesce(match_id, '') = '' THEN 'no_match_id'
                WHEN coalesce(telemetry_url, '') = '' THEN 'no_telemetry_url' END AS reject_reason
    FROM (SELECT *, CASE WHEN json_valid(body) THEN CASE json_type(body) WHEN 'OBJECT' THEN body END END AS fields
          FROM manifest_files)
),
winning_manifests AS (
    SELECT *, count(*) OVER (PARTITION BY match_id) AS files_seen FROM labelled_manifests WHERE reject_reason IS NULL
    QUALIFY file_id = max(file_id) OVER (PARTITION BY match_id)
)
