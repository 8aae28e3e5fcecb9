"""Streaming ingestion into the lake and the manifest table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from matchlake.functions.columns import evaluate_once
from matchlake.functions.json_text import json_array_size
from matchlake.functions.times import utc_date, utc_date_text
from matchlake.operators.events import event_time
from matchlake.operators.joins import join_logs_to_matches
from matchlake.operators.manifests import (
    MANIFEST_KEYS,
    get_latest_manifests,
    get_rejected_files,
    validate_manifests,
)
from matchlake.operators.serving import stamp_ingest_date
from matchlake.plans.silver import materialize_dataset_events
from matchlake.scratch import materialize, scratch_scope
from matchlake.session import cached
from matchlake.storage.silver import SilverLake
from matchlake.storage.warehouse import Change, Warehouse, key_bucket, list_partitions
from matchlake.streaming.copies import deduplicate_stream

LIVE_MANIFESTS = "live_manifests"
REJECTED_MANIFESTS = "rejected_manifests"
REJECTED_DOWNLOADS = "rejected_downloads"


def write_deduplicated_events(events: DataFrame, output_path: str) -> DataStreamWriter:
    """Deduplicate events across all batches and append them to a Parquet table partitioned by event date."""
    return (
        deduplicate_stream(events)
        .withColumn("event_time", event_time())
        .withColumn("event_date", utc_date("event_time"))
        .writeStream.format("parquet")
        .partitionBy("event_date")
        .option("path", output_path)
    )


def manifest_upsert(
    files: DataFrame, stored: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert each match's latest valid manifest into `live_manifests`, seeding the table from `stored`.

    Invalid files go to `rejected_manifests` in the same commit. Each row records the last batch that updated it,
    which makes batch retries idempotent. A batch reads only the partitions containing its matches.
    """
    bucket = key_bucket("match_id")
    if not warehouse.exists(LIVE_MANIFESTS):
        default_columns = (
            "bigint(NULL) AS file_id",
            "0L AS files_seen",
            "-1L AS batch_id",
        )
        initial_df = stored.selectExpr(*MANIFEST_KEYS, "ingest_date", *default_columns)
        warehouse.publish({LIVE_MANIFESTS: Change.append(initial_df).within(bucket)})

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(validate_manifests(batch)) as validated_df:
            existing_df = warehouse.read(
                LIVE_MANIFESTS,
                list_partitions(validated_df.filter("reject_reason IS NULL"), bucket),
            )
            changes = {
                LIVE_MANIFESTS: Change.upsert(
                    _get_changed_manifests(validated_df, existing_df, batch_id),
                    "match_id",
                ).within(bucket),
                REJECTED_MANIFESTS: Change.upsert(
                    get_rejected_files(validated_df), "file_id"
                ),
            }
            warehouse.publish(changes)

    return files.writeStream.foreachBatch(upsert_batch)


def silver_fanout(
    responses: DataFrame,
    manifests: DataFrame,
    silver: SilverLake,
    run_time: datetime | None = None,
) -> DataStreamWriter:
    """Fan out each log to the silver datasets of every match with its URL, keeping the latest download per match.

    The ledger records each match's `download_id`, so late-arriving older logs and retried batches are skipped. A match
    keeps the ingest date of its first log, taken from `run_time` or else the batch's processing time. Invalid
    responses go to `rejected_downloads`.
    """

    def fan_out_batch(batch: DataFrame, _: int) -> None:
        with scratch_scope(silver.spark):
            validated_df = materialize(_validate_log_responses(batch, manifests))
            rejected_df = validated_df.filter("reason IS NOT NULL").select(
                "download_id", "telemetry_url", "status", "reason"
            )
            silver.tables.publish(
                {REJECTED_DOWNLOADS: Change.upsert(rejected_df, "download_id")}
            )
            matches = materialize(
                _filter_newer_logs(
                    validated_df.filter("reason IS NULL"),
                    silver,
                    run_time or datetime.now(UTC),
                )
            )
            silver.write(
                materialize_dataset_events(
                    join_logs_to_matches(batch, matches, "download_id"), silver
                ),
                matches,
            )

    return responses.writeStream.foreachBatch(fan_out_batch)


def _get_changed_manifests(
    validated_df: DataFrame, existing_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return the rows to upsert for matches with a valid file in this batch, skipping those it already updated."""
    dated_df = validated_df.withColumn("ingest_date", utc_date_text("written_at"))
    incoming_df = get_latest_manifests(
        dated_df.select("file_id", *MANIFEST_KEYS, "ingest_date", "reject_reason")
    )
    return (
        existing_df.join(incoming_df, "match_id", "left_semi")
        .unionByName(incoming_df, allowMissingColumns=True)
        .groupBy("match_id")
        .agg(
            F.max(
                F.struct(
                    "file_id", "telemetry_url", "map_name", "game_mode", "ingest_date"
                )
            ).alias("latest"),
            F.sum("files_seen").alias("files_seen"),
            F.count_if(F.col("batch_id") >= batch_id).alias("taken"),
        )
        .filter("taken = 0")
        .select(
            "match_id",
            "latest.*",
            "files_seen",
            F.lit(batch_id).cast("bigint").alias("batch_id"),
        )
        .select(*existing_df.columns)
    )


def _validate_log_responses(responses: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return responses without bodies: one row per match for valid ones, one row with a `reason` for the rest."""
    reject_reason = F.when(~F.col("status").eqNullSafe(200), "failed").when(
        F.isnull("event_count"), "broken"
    )
    match_lookup = manifests.select(F.col("telemetry_url").alias("own_url"), "match_id")
    return (
        responses.withColumn("event_count", evaluate_once(json_array_size("body")))
        .select(
            "download_id",
            "telemetry_url",
            "status",
            reject_reason.alias("reason"),
            "event_count",
        )
        .join(
            match_lookup, F.expr("telemetry_url = own_url AND reason IS NULL"), "left"
        )
        .withColumn(
            "reason",
            F.coalesce("reason", F.when(F.col("match_id").isNull(), "no_manifest")),
        )
    )


def _filter_newer_logs(
    incoming_df: DataFrame, silver: SilverLake, run_time: datetime
) -> DataFrame:
    """Return the batch's latest log per match, unless the lake already has that log or a newer one."""
    latest = F.max(F.struct("download_id", "event_count")).alias("latest")
    logs = stamp_ingest_date(
        incoming_df.groupBy("match_id").agg(latest).select("match_id", "latest.*"),
        run_time,
    )
    existing_df = (
        silver.ledger()
        .join(incoming_df, "match_id", "left_semi")
        .groupBy("match_id")
        .agg(
            F.max("download_id").alias("held_id"),
            F.max("ingest_date").alias("filed_on"),
        )
    )
    return (
        logs.join(existing_df, "match_id", "left")
        .filter("held_id IS NULL OR held_id < download_id")
        .selectExpr(
            "match_id",
            "download_id",
            "event_count",
            "coalesce(filed_on, ingest_date) AS ingest_date",
        )
    )
