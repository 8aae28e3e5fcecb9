"""Parse match documents into typed tables. A `documents` DataFrame has the columns `match_id` and `body`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from matchlake.functions.json_text import is_json_object, parse_json_fields
from matchlake.functions.times import parse_iso_time
from matchlake.sources.schemas import ASSET, ITEM, MATCH, PARTICIPANT, ROSTER, struct

BOT_PREFIX = "ai."
ITEM_TYPES = ("participant", "roster", "asset")

_PARTICIPANT_COLUMNS = (
    "match_id",
    "position",
    "id",
    "attributes.shardId AS shard_id",
    "attributes.stats.name",
    "attributes.stats.playerId AS player_id",
    "attributes.stats.kills",
    "attributes.stats.headshotKills AS headshot_kills",
    "attributes.stats.damageDealt AS damage_dealt",
    "attributes.stats.timeSurvived AS time_survived",
    "attributes.stats.walkDistance AS walk_distance",
    "attributes.stats.rideDistance AS ride_distance",
    "attributes.stats.winPlace AS win_place",
    "attributes.stats.deathType AS death_type",
)


def get_latest_documents(match_responses: DataFrame) -> DataFrame:
    """Return the latest valid response for each match. Revisions supersede earlier documents; failures are ignored."""
    valid_responses = match_responses.filter("status = 200").filter(
        is_json_object("body")
    )
    return valid_responses.groupBy("match_id").agg(
        F.max_by("body", "response_id").alias("body")
    )


def is_human(account_col: str) -> Column:
    """Return a predicate matching non-null, non-bot account ids."""
    return ~F.col(account_col).startswith(BOT_PREFIX)


def telemetry_url(assets_only: bool = False) -> Column:
    """Return the URL of the first item named 'telemetry' in the parsed `included` array, ignoring any later ones."""
    items = _filter_included("asset") if assets_only else F.col("included")
    telemetry_items = F.filter(
        items, lambda item: item["attributes"]["name"] == "telemetry"
    )
    return F.get(telemetry_items, 0)["attributes"]["URL"]


def matches(documents: DataFrame) -> DataFrame:
    """Extract the match record (`data`) from each document that has one."""
    return (
        parse_json_fields(documents, "body", struct(data=MATCH))
        .filter("data IS NOT NULL")
        .selectExpr(
            "match_id",
            "data.type",
            "data.id",
            "data.attributes.createdAt AS attributes_created_at",
            "data.attributes.duration AS attributes_duration",
            "data.attributes.gameMode AS attributes_game_mode",
            "data.attributes.mapName AS attributes_map_name",
            "data.attributes.isCustomMatch AS attributes_is_custom_match",
            "data.attributes.shardId AS attributes_shard_id",
            "data.attributes.season.number AS attributes_season_number",
            "data.attributes.season.ranked AS attributes_season_ranked",
            "data.relationships.assets.data.id AS relationships_assets_data",
        )
    )


def deduplicate_items(items: DataFrame) -> DataFrame:
    """Keep the first occurrence of each item id per document. Items with a null id are dropped."""
    row_number = F.row_number().over(
        Window.partitionBy("match_id", "id").orderBy("position")
    )
    return (
        items.filter("id IS NOT NULL")
        .withColumn("_place", row_number)
        .filter("_place = 1")
        .drop("_place")
    )


def extract_participants(documents: DataFrame) -> DataFrame:
    """Extract participants and their statistics, including duplicates."""
    return _extract_items(documents, "participant", PARTICIPANT).selectExpr(
        *_PARTICIPANT_COLUMNS
    )


def extract_participants_with_match_info(documents: DataFrame) -> DataFrame:
    """Extract participants, including duplicates, with the match's map, mode, duration and start time."""
    match_columns = (
        "match.mapName AS map_name",
        "match.gameMode AS game_mode",
        "match.duration",
        "created_at",
    )
    items = _extract_items(documents, "participant", PARTICIPANT).withColumn(
        "created_at", parse_iso_time("match.createdAt")
    )
    return items.selectExpr(*_PARTICIPANT_COLUMNS, *match_columns)


def extract_appearances(documents: DataFrame) -> DataFrame:
    """Extract deduplicated participants with the match's map, mode, duration and start time.

    This is the base table for player analyses.
    """
    return deduplicate_items(extract_participants_with_match_info(documents))


def extract_human_appearances(documents: DataFrame) -> DataFrame:
    """Extract the appearances of human players, renaming `player_id` to `account_id`."""
    return (
        extract_appearances(documents)
        .filter(is_human("player_id"))
        .withColumnRenamed("player_id", "account_id")
    )


def extract_rosters(documents: DataFrame) -> DataFrame:
    """Extract team rosters and their participant ids, including duplicates."""
    return _extract_items(documents, "roster", ROSTER).selectExpr(
        "match_id",
        "position",
        "id",
        "attributes.shardId AS shard_id",
        "attributes.won",
        "attributes.stats.rank",
        "attributes.stats.teamId AS team_id",
        "relationships.team.data AS team_data",
        "relationships.participants.data.id AS participants_data",
    )


def extract_assets(documents: DataFrame) -> DataFrame:
    """Extract assets with their names and URLs, including duplicates."""
    return _extract_items(documents, "asset", ASSET).selectExpr(
        "match_id",
        "position",
        "id",
        "attributes.name",
        "attributes.URL AS url",
        "attributes.createdAt AS created_at",
    )


def extract_asset_refs(documents: DataFrame) -> DataFrame:
    """Extract each match's asset references and flag whether they resolve to an included item."""
    refs_expr = """transform(data.relationships.assets.data, (ref, position) -> struct(
        position,
        ref.type AS type,
        ref.id AS asset_id,
        ref.type IS NOT NULL AND ref.id IS NOT NULL AND array_contains(included, ref) <=> true AS resolved
    ))"""
    parsed = parse_json_fields(
        documents, "body", struct(data=MATCH, included=ArrayType(ITEM))
    )
    return parsed.selectExpr("match_id", f"inline({refs_expr})")


def count_items(documents: DataFrame) -> DataFrame:
    """Return each document's item counts by type and the URL of its telemetry asset."""
    counts = (
        F.zeroifnull(F.array_size(_filter_included(item_type)))
        .cast("bigint")
        .alias(f"{item_type}s")
        for item_type in ITEM_TYPES
    )
    parsed = parse_json_fields(documents, "body", struct(included=ArrayType(ASSET)))
    return parsed.select(
        "match_id", *counts, telemetry_url(assets_only=True).alias("telemetry_url")
    )


def _extract_items(
    documents: DataFrame, item_type: str, item_schema: StructType
) -> DataFrame:
    # The outer explode keeps Spark from inferring a size filter, which would parse every item two more times.
    return (
        parse_json_fields(
            documents,
            "body",
            struct(
                data=StructType([MATCH["attributes"]]), included=ArrayType(item_schema)
            ),
        )
        .selectExpr(
            "match_id",
            "data.attributes AS match",
            "posexplode_outer(included) AS (position, item)",
        )
        .filter(F.col("item.type") == item_type)
        .select("match_id", "match", "position", "item.*")
    )


def _filter_included(item_type: str) -> Column:
    return F.filter("included", lambda item: item["type"] == item_type)
