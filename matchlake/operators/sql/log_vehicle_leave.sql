SELECT
    match_id,
    '2024-02-01' AS ingest_date,
    event_time AS ingested_at,
    "character".name AS character_name,
    "character".accountId AS account_id,
    CAST("character".teamId AS INT) AS team_id,
    if(isnan("character".health), NULL, "character".health) AS character_health,
    if(isnan("character".location.x), NULL, "character".location.x) AS character_location_x,
    if(isnan("character".location.y), NULL, "character".location.y) AS character_location_y,
    if(isnan("character".location.z), NULL, "character".location.z) AS character_location_z,
    character_places.text AS "zone",
    CAST(seatIndex AS INT) AS seat_index,
    if(isnan(rideDistance), NULL, rideDistance) AS ride_distance,
    if(isnan(maxSpeed), NULL, maxSpeed) AS max_speed,
    vehicle.vehicleType AS vehicle_type,
    vehicle.vehicleId AS vehicle_id,
    CAST(vehicle.seatIndex AS INT) AS vehicle_seat_index,
    if(isnan(vehicle.healthPercent), NULL, vehicle.healthPercent) AS vehicle_health_percent,
    if(isnan(vehicle.feulPercent), NULL, vehicle.feulPercent) AS vehicle_fuel_percent,
    if(isnan(vehicle.altitudeAbs), NULL, vehicle.altitudeAbs) AS vehicle_altitude_abs,
    if(isnan(vehicle.altitudeRel), NULL, vehicle.altitudeRel) AS vehicle_altitude_rel,
    if(isnan(vehicle.velocity), NULL, vehicle.velocity) AS vehicle_velocity,
    vehicle.isEngineOn AS is_engine_on,
    vehicle.isInWaterVolume AS is_in_water_volume,
    vehicle.isWheelsInAir AS is_wheels_in_air,
    if(isnan(vehicle.location.x), NULL, vehicle.location.x) AS vehicle_location_x,
    if(isnan(vehicle.location.y), NULL, vehicle.location.y) AS vehicle_location_y,
    if(isnan(vehicle.location.z), NULL, vehicle.location.z) AS vehicle_location_z
FROM event_rows
LEFT JOIN zone_texts character_places ON character_places.places IS NOT DISTINCT FROM "character".zone
WHERE _T = 'LogVehicleLeave'
