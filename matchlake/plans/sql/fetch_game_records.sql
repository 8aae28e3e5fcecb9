WITH pages AS (
    SELECT run_at, page_offset, arg_max(body, response_id) AS body
    FROM game_responses
    WHERE page_limit = 100 AND status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) END = 'ARRAY'
    GROUP BY ALL
),
asked AS (SELECT run_at, unnest(range(0, 100 * count(*) + 100, 100)) AS page_offset FROM game_responses GROUP BY run_at),
ends AS (
    SELECT run_at, min(page_offset) AS last_offset, arg_min(body IS NULL, page_offset) AS failed
    FROM asked LEFT JOIN pages USING (run_at, page_offset) WHERE body IS NULL OR json_array_length(body) < 100 GROUP BY ALL
),
games AS (
    SELECT run_at, true AS found, try_cast(regexp_extract(json_value(game, 'id'), '^-?\d+$') AS BIGINT) AS id,
           try_cast(regexp_extract(json_value(game, 'updated_at'), '^-?\d+$') AS BIGINT) AS updated_at
    FROM (SELECT run_at, unnest(json_extract(body, '$[*]')) AS game
          FROM pages JOIN asked USING (run_at, page_offset) JOIN ends USING (run_at) WHERE page_offset <= last_offset)
    WHERE json_type(game) = 'OBJECT'
),
runs AS (
    SELECT run_at, failed, last_offset, count(found) AS records,
           {'rows': count(found), 'games': count(DISTINCT id), 'newest': max(updated_at)} AS figures
    FROM ends LEFT JOIN games USING (run_at) GROUP BY run_at, failed, last_offset
)
SELECT make_timestamp(epoch_us(run_at)) AS run_at,
       CASE WHEN failed THEN 'failed' WHEN records = 0 THEN 'empty' ELSE 'replaced' END AS outcome,
       last_offset // 100 + IF(failed, 0, 1) AS pages, records, IF(failed, last_offset, NULL) AS failed_offset,
       coalesce(held.rows, 0) AS catalogue_rows, coalesce(held.games, 0) AS catalogue_games, held.newest AS newest_update
FROM (SELECT *, last_value(IF(NOT failed AND records > 0, figures, NULL) IGNORE NULLS) OVER (ORDER BY run_at) AS held FROM runs)
