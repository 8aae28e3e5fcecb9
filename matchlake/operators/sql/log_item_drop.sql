SELECT
    match_id,
    '2024-02-01' AS ingest_date,
    event_time AS ingested_at,
    "character".name AS character_name,
    if(isnan("character".location.x), NULL, "character".location.x) AS location_x,
    if(isnan("character".location.y), NULL, "character".location.y) AS location_y,
    if(isnan("character".location.z), NULL, "character".location.z) AS location_z,
    character_places.text AS "zone",
    item.category AS category
FROM event_rows
LEFT JOIN zone_texts character_places ON character_places.places IS NOT DISTINCT FROM "character".zone
WHERE _T = 'LogItemDrop'
