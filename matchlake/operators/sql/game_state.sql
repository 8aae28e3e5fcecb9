SELECT
    match_id,
    '2024-02-01' AS ingest_date,
    if(isnan(gameState.elapsedTime), NULL, gameState.elapsedTime) AS elapsed_time,
    if(isnan(gameState.safetyZonePosition.x), NULL, gameState.safetyZonePosition.x) AS safety_zone_x,
    if(isnan(gameState.safetyZonePosition.y), NULL, gameState.safetyZonePosition.y) AS safety_zone_y,
    if(isnan(gameState.safetyZoneRadius), NULL, gameState.safetyZoneRadius) AS safety_zone_radius,
    if(isnan(gameState.poisonGasWarningPosition.x), NULL, gameState.poisonGasWarningPosition.x) AS warning_zone_x,
    if(isnan(gameState.poisonGasWarningPosition.y), NULL, gameState.poisonGasWarningPosition.y) AS warning_zone_y,
    if(isnan(gameState.poisonGasWarningRadius), NULL, gameState.poisonGasWarningRadius) AS warning_zone_radius,
    TIMESTAMP '2024-02-01' AS ingested_at
FROM event_rows
WHERE _T = 'LogGameStatePeriodic'
