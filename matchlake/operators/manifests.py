"""Build and validate manifests, the metadata records that point to each match's event log."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from matchlake.functions.columns import evaluate_once
from matchlake.functions.json_text import (
    is_json_object,
    quote_json_numbers,
    parse_json_fields,
    nullify_deeply_nested,
)
from matchlake.functions.times import ingest_date_of, parse_iso_time, time_literal
from matchlake.operators.documents import telemetry_url
from matchlake.sources.schemas import ASSET, MANIFEST, MATCH, struct

MANIFEST_KEYS = ("match_id", "telemetry_url", "map_name", "game_mode")


def build_manifests(documents: DataFrame) -> DataFrame:
    """Build a manifest from each match document, including its serialized JSON as `raw_manifest`.

    `outcome` is 'no_document' for a null body, 'no_url' for a missing telemetry URL, and 'written' otherwise.
    """
    flagged_df = documents.select(
        "match_id", F.col("body").isNotNull().alias("found"), "body"
    )
    parsed_df = parse_json_fields(
        flagged_df, "body", struct(data=MATCH, included=ArrayType(ASSET))
    )
    outcome = (
        F.when(~F.col("found"), "no_document")
        .when(_is_missing("telemetry_url"), "no_url")
        .otherwise("written")
    )
    manifests = parsed_df.withColumn("telemetry_url", telemetry_url()).select(
        "match_id",
        outcome.alias("outcome"),
        "telemetry_url",
        F.col("data.attributes.mapName").alias("map_name"),
        F.col("data.attributes.gameMode").alias("game_mode"),
        F.col("data.attributes.createdAt").alias("match_created_at"),
    )
    return manifests.withColumn(
        "raw_manifest",
        F.to_json(F.struct(*MANIFEST_KEYS), {"ignoreNullFields": "false"}),
    )


def validate_manifests(files: DataFrame) -> DataFrame:
    """Parse each file's `body` and set `reject_reason` to the first failed validation rule. Values are not trimmed."""
    depth_checked_df = files.withColumn(
        "text", evaluate_once(nullify_deeply_nested("body"))
    )
    normalized_df = depth_checked_df.withColumn(
        "text", evaluate_once(quote_json_numbers("text"))
    )
    normalized_df = normalized_df.withColumn(
        "readable", evaluate_once(is_json_object("text"))
    )
    parsed_df = parse_json_fields(
        normalized_df.withColumn("text", F.when(F.col("readable"), F.col("text"))),
        "text",
        MANIFEST,
    )
    reject_reason = (
        F.when(~F.col("readable"), "unreadable")
        .when(_is_missing("match_id"), "no_match_id")
        .when(_is_missing("telemetry_url"), "no_telemetry_url")
    )
    return parsed_df.withColumn("reject_reason", reject_reason).drop("readable")


def get_rejected_files(validated_files: DataFrame) -> DataFrame:
    """Return the files that failed validation, with the reject reason and the full body."""
    return validated_files.filter("reject_reason IS NOT NULL").select(
        "file_id", "written_at", "reject_reason", "body"
    )


def get_latest_manifests(validated_files: DataFrame) -> DataFrame:
    """Return the most recently loaded valid file for each match, with the valid file count as `files_seen`."""
    value_cols = validated_files.drop("file_id", "match_id", "reject_reason").columns
    return (
        validated_files.filter("reject_reason IS NULL")
        .groupBy("match_id")
        .agg(
            F.max(F.struct("file_id", *value_cols)).alias("latest"),
            F.count("*").alias("files_seen"),
        )
        .select("match_id", "latest.*", "files_seen")
    )


def to_manifest_rows(
    manifests: DataFrame, run_time: datetime, ingest_date: Column | None = None
) -> DataFrame:
    """Convert manifests to table rows timestamped with `run_time`. `ingest_date` defaults to the run date."""
    run_timestamp = time_literal(run_time)
    return manifests.select(
        "match_id",
        "telemetry_url",
        (F.lit(ingest_date_of(run_time)) if ingest_date is None else ingest_date).alias(
            "ingest_date"
        ),
        run_timestamp.alias("extracted_at"),
        parse_iso_time("match_created_at").alias("match_created_at"),
        "map_name",
        "game_mode",
        "raw_manifest",
        run_timestamp.alias("ingested_at"),
    )


def find_pending_telemetry(manifests: DataFrame, events: DataFrame) -> DataFrame:
    """Return manifests with a URL but no stored events. Another match's events never count, even for the same URL."""
    manifests_with_url = manifests.filter("telemetry_url <> ''").select(
        "match_id", "telemetry_url", "ingest_date"
    )
    return manifests_with_url.join(
        events.select("match_id").distinct(), "match_id", "left_anti"
    )


def _is_missing(col_name: str) -> Column:
    return F.coalesce(col_name, F.lit("")) == ""
