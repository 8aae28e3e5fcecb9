"""Schemas for the JSON documents and input tables. Field names keep the match service's spelling."""

from collections.abc import Collection

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN, TIME = BooleanType(), TimestampType()


def struct(*bases: StructType, **fields: DataType) -> StructType:
    """Build a StructType from the fields of `bases`, followed by the keyword arguments as nullable fields."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def field_type(schema: DataType, path: str) -> DataType | None:
    """Return the data type of the field at a dotted path, or None if the schema has no such field."""
    for name in path.split("."):
        if not isinstance(schema, StructType) or name not in schema.names:
            return None
        schema = schema[name].dataType
    return schema


def prune_schema(schema: StructType, paths: Collection[str]) -> StructType:
    """Return a schema containing only the fields at the given dotted paths."""
    selected_fields = {}
    for field in schema:
        nested_paths = [
            path.partition(".")[2]
            for path in paths
            if path.startswith(f"{field.name}.")
        ]
        if field.name in paths:
            selected_fields[field.name] = field.dataType
        elif nested_paths:
            selected_fields[field.name] = prune_schema(field.dataType, nested_paths)
    return struct(**selected_fields)


_POINT = struct(x=DOUBLE, y=DOUBLE)
_LOCATION = struct(_POINT, z=DOUBLE)
_CHARACTER = struct(
    name=TEXT,
    accountId=TEXT,
    teamId=LONG,
    health=DOUBLE,
    location=_LOCATION,
    zone=ArrayType(TEXT),
)

EVENT = struct(
    _T=TEXT,
    _D=TEXT,
    elapsedTime=DOUBLE,
    common=struct(isGame=DOUBLE),
    character=_CHARACTER,
    attacker=struct(_CHARACTER, isInVehicle=BOOLEAN),
    victim=_CHARACTER,
    killer=struct(name=TEXT),
    gameState=struct(
        elapsedTime=DOUBLE,
        safetyZonePosition=_POINT,
        safetyZoneRadius=DOUBLE,
        poisonGasWarningPosition=_POINT,
        poisonGasWarningRadius=DOUBLE,
    ),
    item=struct(category=TEXT, subCategory=TEXT),
    weapon=struct(itemId=TEXT, category=TEXT, subCategory=TEXT, stackCount=LONG),
    vehicle=struct(
        vehicleType=TEXT,
        vehicleId=TEXT,
        seatIndex=LONG,
        healthPercent=DOUBLE,
        feulPercent=DOUBLE,
        altitudeAbs=DOUBLE,
        altitudeRel=DOUBLE,
        velocity=DOUBLE,
        isEngineOn=BOOLEAN,
        isInWaterVolume=BOOLEAN,
        isWheelsInAir=BOOLEAN,
        location=_LOCATION,
    ),
    seatIndex=LONG,
    rideDistance=DOUBLE,
    maxSpeed=DOUBLE,
    attackId=LONG,
    attackType=TEXT,
    fireWeaponStackCount=LONG,
    damageTypeCategory=TEXT,
    damageReason=TEXT,
    damage=DOUBLE,
    damageCauserName=TEXT,
    isThroughPenetrableWall=BOOLEAN,
)

ITEM = struct(type=TEXT, id=TEXT)
_LINKS = struct(data=ArrayType(ITEM))

SAMPLE = struct(data=struct(relationships=struct(matches=_LINKS)))

# A match document has one MATCH under `data` and a mixed array of PARTICIPANT, ROSTER and ASSET under `included`.
MATCH = struct(
    ITEM,
    attributes=struct(
        createdAt=TEXT,
        duration=LONG,
        gameMode=TEXT,
        mapName=TEXT,
        isCustomMatch=BOOLEAN,
        shardId=TEXT,
        season=struct(number=LONG, ranked=BOOLEAN),
    ),
    relationships=struct(assets=_LINKS),
)
PARTICIPANT = struct(
    ITEM,
    attributes=struct(
        shardId=TEXT,
        stats=struct(
            name=TEXT,
            playerId=TEXT,
            kills=LONG,
            headshotKills=LONG,
            damageDealt=DOUBLE,
            timeSurvived=LONG,
            walkDistance=DOUBLE,
            rideDistance=DOUBLE,
            winPlace=LONG,
            deathType=TEXT,
        ),
    ),
)
ROSTER = struct(
    ITEM,
    attributes=struct(shardId=TEXT, won=BOOLEAN, stats=struct(rank=LONG, teamId=LONG)),
    relationships=struct(team=struct(data=TEXT), participants=_LINKS),
)
ASSET = struct(ITEM, attributes=struct(name=TEXT, URL=TEXT, createdAt=TEXT))

MANIFEST = struct(
    match_id=TEXT,
    telemetry_url=TEXT,
    map_name=TEXT,
    game_mode=TEXT,
    match_created_at=TEXT,
)

_NAMED_IDS = ArrayType(struct(id=LONG, name=TEXT))
GAME = struct(
    id=LONG,
    name=TEXT,
    summary=TEXT,
    updated_at=LONG,
    platforms=_NAMED_IDS,
    game_engines=_NAMED_IDS,
)

_RESPONSE = struct(fetched_at=TIME, status=INT, body=TEXT)

TABLES = {
    "telemetry_events": struct(struct(match_id=TEXT, event_seq=LONG), EVENT),
    "sample_responses": struct(struct(sample_id=LONG, shard=TEXT), _RESPONSE),
    "match_responses": struct(struct(response_id=LONG, match_id=TEXT), _RESPONSE),
    "telemetry_responses": struct(
        struct(download_id=LONG, telemetry_url=TEXT), _RESPONSE
    ),
    "manifest_files": struct(file_id=LONG, written_at=TIME, body=TEXT),
    "stored_manifests": struct(
        match_id=TEXT,
        telemetry_url=TEXT,
        ingest_date=TEXT,
        extracted_at=TIME,
        match_created_at=TIME,
        map_name=TEXT,
        game_mode=TEXT,
        raw_manifest=TEXT,
        ingested_at=TIME,
    ),
    "game_records": struct(struct(record_id=LONG), GAME),
    "game_responses": struct(
        struct(response_id=LONG, run_at=TIME, page_offset=LONG, page_limit=LONG),
        _RESPONSE,
    ),
}
