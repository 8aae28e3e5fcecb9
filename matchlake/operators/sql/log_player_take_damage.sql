SELECT
    match_id,
    '2024-02-01' AS ingest_date,
    event_time AS ingested_at,
    attackId AS attack_id,
    attacker.name AS attacker_name,
    attacker.accountId AS attacker_account_id,
    CAST(attacker.teamId AS INT) AS attacker_team_id,
    if(isnan(attacker.health), NULL, attacker.health) AS attacker_health,
    if(isnan(attacker.location.x), NULL, attacker.location.x) AS attacker_location_x,
    if(isnan(attacker.location.y), NULL, attacker.location.y) AS attacker_location_y,
    if(isnan(attacker.location.z), NULL, attacker.location.z) AS attacker_location_z,
    attacker_places.text AS attacker_zone,
    victim.name AS victim_name,
    victim.accountId AS victim_account_id,
    CAST(victim.teamId AS INT) AS victim_team_id,
    if(isnan(victim.health), NULL, victim.health) AS victim_health,
    if(isnan(victim.location.x), NULL, victim.location.x) AS victim_location_x,
    if(isnan(victim.location.y), NULL, victim.location.y) AS victim_location_y,
    if(isnan(victim.location.z), NULL, victim.location.z) AS victim_location_z,
    victim_places.text AS victim_zone,
    damageTypeCategory AS damage_type_category,
    damageReason AS damage_reason,
    if(isnan(damage), NULL, damage) AS damage,
    damageCauserName AS damage_causer_name,
    isThroughPenetrableWall AS is_through_penetrable_wall,
    if(isnan(common.isGame), NULL, common.isGame) AS is_game
FROM event_rows
LEFT JOIN zone_texts attacker_places ON attacker_places.places IS NOT DISTINCT FROM attacker.zone
LEFT JOIN zone_texts victim_places ON victim_places.places IS NOT DISTINCT FROM victim.zone
WHERE _T = 'LogPlayerTakeDamage'
