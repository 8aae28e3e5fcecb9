WITH moves AS (
    SELECT match_id, event_seq, "character".name AS player_name, _T, event_time, vehicle.vehicleId AS vehicle_id,
           CASE WHEN isfinite(vehicle.feulPercent) THEN vehicle.feulPercent END AS fuel,
           CASE WHEN isfinite(rideDistance) THEN rideDistance END AS ride_distance,
           CASE WHEN isfinite(maxSpeed) THEN maxSpeed END AS max_speed,
           row_number() OVER (PARTITION BY match_id, player_name ORDER BY event_time, event_seq) AS n
    FROM unique_events
    WHERE _T IN ('LogVehicleRide', 'LogVehicleLeave') AND event_time IS NOT NULL AND player_name IS NOT NULL
)
SELECT match_id, coalesce(r.event_seq, l.event_seq) AS event_seq, player_name,
       CASE WHEN r._T IS NULL THEN 'no_ride' WHEN l._T IS NULL THEN 'no_leave' ELSE 'complete' END AS state,
       CASE WHEN r._T IS NULL THEN l.vehicle_id ELSE r.vehicle_id END AS vehicle_id,
       (epoch_us(l.event_time) - epoch_us(r.event_time)) / 1e6 AS seconds, r.fuel - l.fuel AS fuel_used,
       l.ride_distance, l.max_speed
FROM (SELECT * REPLACE (n + 1 AS n) FROM moves WHERE _T = 'LogVehicleRide') r
FULL JOIN (FROM moves WHERE _T = 'LogVehicleLeave') l USING (match_id, player_name, n)
