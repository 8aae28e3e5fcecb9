SELECT
    match_id,
    '2024-02-01' AS ingest_date,
    event_time AS ingested_at,
    attackId AS attack_id,
    attackType AS attack_type,
    CAST(fireWeaponStackCount AS INT) AS fire_weapon_stack_count,
    attacker.name AS attacker_name,
    attacker.accountId AS attacker_account_id,
    CAST(attacker.teamId AS INT) AS attacker_team_id,
    if(isnan(attacker.health), NULL, attacker.health) AS attacker_health,
    if(isnan(attacker.location.x), NULL, attacker.location.x) AS attacker_location_x,
    if(isnan(attacker.location.y), NULL, attacker.location.y) AS attacker_location_y,
    if(isnan(attacker.location.z), NULL, attacker.location.z) AS attacker_location_z,
    attacker_places.text AS "zone",
    attacker.isInVehicle AS attacker_is_in_vehicle,
    weapon.itemId AS weapon_id,
    weapon.category AS weapon_category,
    weapon.subCategory AS weapon_sub_category,
    CAST(weapon.stackCount AS INT) AS weapon_stack_count,
    if(isnan(common.isGame), NULL, common.isGame) AS is_game
FROM event_rows
LEFT JOIN zone_texts attacker_places ON attacker_places.places IS NOT DISTINCT FROM attacker.zone
WHERE _T = 'LogPlayerAttack'
