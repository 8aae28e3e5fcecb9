WITH played AS (
    SELECT map_name, CAST(make_timestamp(epoch_us(match_created_at)) AS DATE) AS played_on
    FROM stored_manifests WHERE match_created_at IS NOT NULL
),
calendar AS (
    SELECT CAST(unnest(generate_series(min(played_on), max(played_on), INTERVAL 1 DAY)) AS DATE) AS match_date
    FROM played
)
SELECT map_name, match_date, count(*) FILTER (WHERE played_on = match_date) AS match_count,
       count(*) FILTER (WHERE played_on BETWEEN match_date - 6 AND match_date) AS matches_7d,
       match_count / nullif(sum(match_count) OVER (PARTITION BY match_date), 0) AS day_share
FROM played, calendar GROUP BY map_name, match_date
