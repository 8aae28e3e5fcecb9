WITH files AS (
    SELECT download_id, CASE WHEN json_valid(body) THEN CASE json_type(body) WHEN 'ARRAY' THEN body END END AS body
    FROM telemetry_responses WHERE status = 200
),
elements AS (
    SELECT download_id, generate_subscripts(list, 1) - 1 AS event_seq, unnest(list) AS e
    FROM (SELECT download_id, json_extract(body, '$[*]') AS list FROM files)
)
SELECT download_id, event_seq, CASE WHEN json_type(e) = 'OBJECT' THEN NULL ELSE 'bad_event' END AS problem,
       json_value(e, '$._T') ->> '$' AS event_type, json_value(e, '$._D') ->> '$' AS event_time_text,
       try_cast(json_value(e, '$.elapsedTime')::VARCHAR AS DOUBLE) AS elapsed_time,
       json_value(e, '$.character.name') ->> '$' AS character_name,
       try_cast(json_value(e, '$.character.location.x')::VARCHAR AS DOUBLE) AS location_x,
       CASE WHEN json_type(e, '$.character.zone') = 'ARRAY'
            THEN [(json_value(place, '$') ->> '$') FOR place IN json_extract(e, '$.character.zone[*]')]
       END AS "zone",
       try_cast(regexp_extract(json_value(e, '$.attackId'), '^-?\d+$') AS BIGINT) AS attack_id,
       try_cast(json_value(e, '$.damage')::VARCHAR AS DOUBLE) AS damage,
       try_cast(json_value(e, '$.vehicle.feulPercent')::VARCHAR AS DOUBLE) AS fuel_percent
FROM elements
UNION ALL BY NAME
SELECT download_id, -1 AS event_seq, 'bad_file' AS problem FROM files WHERE body IS NULL
