SELECT
    match_id,
    '2024-02-01' AS ingest_date,
    event_time AS ingested_at,
    "character".name AS character_name,
    CAST("character".teamId AS INT) AS team_id,
    if(isnan("character".health), NULL, "character".health) AS character_health,
    character_places.text AS "zone",
    item.subCategory AS sub_category
FROM event_rows
LEFT JOIN zone_texts character_places ON character_places.places IS NOT DISTINCT FROM "character".zone
WHERE _T = 'LogRemedyUse'
