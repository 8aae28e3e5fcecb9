"""Ingest raw match documents, manifests and event logs into the bronze layer."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.errors import MissingSourceError, RejectedInputError
from matchlake.functions.paths import path_segment
from matchlake.operators.joins import (
    salted_join,
    join_logs_to_matches,
    filter_by_matches,
)
from matchlake.operators.logs import parse_log_events, find_log_errors
from matchlake.operators.manifests import (
    MANIFEST_KEYS,
    build_manifests,
    get_latest_manifests,
    to_manifest_rows,
    get_rejected_files,
    validate_manifests,
)
from matchlake.operators.samples import get_distinct_matches
from matchlake.operators.serving import stamp_ingest_date
from matchlake.scratch import materialize, materialize_and_measure
from matchlake.sources.match_service import MatchService
from matchlake.storage.bronze import (
    LOG_DOWNLOADS,
    MANIFEST_OUTCOMES,
    MATCH_DOCUMENTS,
    REJECTED_LAKE_FILES,
    REJECTED_MANIFESTS,
    BronzeLake,
)
from matchlake.storage.warehouse import Change, ParquetWarehouse, Warehouse

MANIFEST_TABLE = "raw_match_manifest"


def fetch_samples(
    spark: SparkSession,
    service: MatchService,
    shards: Sequence[str],
    run_time: datetime,
) -> DataFrame:
    """Fetch recent matches once per shard. Raises if no shard returns a sample, e.g. with an invalid token."""
    samples = materialize(service.samples(spark, shards, run_time))
    if samples.filter("body IS NOT NULL").isEmpty():
        statuses = dict(samples.select("shard", "status").take(len(shards)))
        raise MissingSourceError(f"No shard returned a sample; statuses: {statuses}")
    return samples


def fetch_match_details(
    matches: DataFrame, service: MatchService, bronze: BronzeLake
) -> DataFrame:
    """Request each match's document once and save it.

    A failed request yields a row with its outcome instead of raising, and never overwrites a saved document.
    """
    return bronze.record_requests(MATCH_DOCUMENTS, service.documents(matches))


def ensure_documents(
    matches: DataFrame, service: MatchService, bronze: BronzeLake, refresh: bool = False
) -> DataFrame:
    """Return each match's `match_id` and document `body`, which is null only if no request for it has ever succeeded.

    Saved documents with a telemetry URL are not refetched, unless `refresh` is set to pick up revisions.
    """
    if (request_history := bronze.recorded_requests(MATCH_DOCUMENTS, matches)) is None:
        return fetch_match_details(matches, service, bronze).select("match_id", "body")
    saved_documents = materialize(
        filter_by_matches(request_history.filter("outcome = 'ok'"), matches).select(
            "match_id", "body"
        )
    )
    complete_manifests = build_manifests(saved_documents).filter("outcome = 'written'")
    fetched_documents = fetch_match_details(
        (
            matches
            if refresh
            else matches.join(complete_manifests, "match_id", "left_anti")
        ),
        service,
        bronze,
    )
    joined_df = fetched_documents.join(
        saved_documents.withColumnRenamed("body", "saved_body"), "match_id", "full"
    )
    return joined_df.selectExpr("match_id", "coalesce(body, saved_body) AS body")


def extract_match_manifests(
    samples: DataFrame,
    service: MatchService,
    bronze: BronzeLake,
    run_time: datetime,
    refresh: bool = False,
) -> DataFrame:
    """Write a manifest file for every sampled match that has a log. Records and returns every match's outcome."""
    documents = ensure_documents(
        get_distinct_matches(samples), service, bronze, refresh
    )
    outcomes = bronze.records.save(
        MANIFEST_OUTCOMES, Change.upsert(build_manifests(documents), "match_id")
    )
    bronze.write_manifests(
        stamp_ingest_date(outcomes.filter("outcome = 'written'"), run_time)
    )
    return outcomes


def quarantine_invalid_manifests(
    files: DataFrame, bronze: BronzeLake, strict: bool = False
) -> DataFrame:
    """Validate manifest files and quarantine the rejected ones. In strict mode, any rejection raises an error."""
    validated_files = materialize(validate_manifests(files))
    rejected_files = bronze.records.save(
        REJECTED_MANIFESTS,
        Change.upsert(get_rejected_files(validated_files), "file_id"),
    )
    if strict and (
        first_rejected := rejected_files.select("file_id", "reject_reason").first()
    ):
        raise RejectedInputError(
            f"Manifest file {first_rejected.file_id} was rejected: {first_rejected.reject_reason}"
        )
    return validated_files


def load_manifest_table(
    files: DataFrame,
    bronze: BronzeLake,
    warehouse: Warehouse,
    run_time: datetime,
    strict: bool = False,
) -> DataFrame:
    """Write each match's latest valid manifest to the lake, upsert it into the manifest table and return the table.

    A new manifest overwrites every column of the existing row, even with nulls.
    """
    latest_manifests = get_latest_manifests(
        quarantine_invalid_manifests(files, bronze, strict)
    ).withColumnRenamed("body", "raw_manifest")
    manifest_rows = materialize(to_manifest_rows(latest_manifests, run_time))
    bronze.write_manifests(manifest_rows)
    upsert_manifests(manifest_rows, warehouse)
    return warehouse.read(MANIFEST_TABLE)


def upsert_manifests(manifest_rows: DataFrame, warehouse: Warehouse) -> None:
    """Upsert rows into the manifest table on its primary key, `match_id`."""
    warehouse.publish(
        {
            MANIFEST_TABLE: Change.upsert(manifest_rows, "match_id").with_primary_key(
                "match_id"
            )
        }
    )


def rebuild_manifest_table(
    bronze: BronzeLake, warehouse: Warehouse, run_time: datetime
) -> DataFrame:
    """Overwrite the manifest table from the lake's manifest files and return an outcome for every file.

    `outcome` is 'restored' for each match's valid file with the latest ingest date, 'superseded' for its other valid
    files, and 'rejected' for invalid files. Rejected files are recorded with their path and reject reason.
    """
    files = materialize(
        validate_manifests(bronze.read_manifests()).withColumn(
            "size_bytes", F.octet_length("body")
        )
    )
    rejected_files = files.filter("reject_reason IS NOT NULL")
    valid_files = files.filter("reject_reason IS NULL")
    latest_paths = valid_files.groupBy("match_id").agg(
        F.max(F.struct("ingest_date", "path"))["path"].alias("path")
    )
    valid_files = valid_files.join(
        latest_paths.select("path", F.lit("restored").alias("outcome")), "path", "left"
    )
    restored_files = valid_files.filter("outcome = 'restored'").withColumnRenamed(
        "body", "raw_manifest"
    )
    manifest_rows = to_manifest_rows(
        restored_files, run_time, ingest_date=F.col("ingest_date")
    )
    bronze.records.publish(
        {
            REJECTED_LAKE_FILES: Change.overwrite(
                rejected_files.select("path", "reject_reason", "body")
            )
        }
    )
    warehouse.publish(
        {MANIFEST_TABLE: Change.overwrite(manifest_rows).with_primary_key("match_id")}
    )

    folder = F.when(
        path_segment("match_id") == F.col("folder"), F.col("match_id")
    ).otherwise(F.col("folder"))
    metadata_exprs = ("ingest_date", "folder", "bigint(size_bytes) AS size_bytes")
    return (
        valid_files.withColumn("folder", folder)
        .selectExpr(
            *metadata_exprs,
            "coalesce(outcome, 'superseded') AS outcome",
            *MANIFEST_KEYS,
        )
        .unionByName(
            rejected_files.selectExpr(*metadata_exprs, "'rejected' AS outcome"),
            allowMissingColumns=True,
        )
    )


def fetch_telemetry(
    manifests: DataFrame,
    service: MatchService,
    bronze: BronzeLake,
    strict: bool = False,
) -> DataFrame:
    """Download every manifest's log into one raw file per match. In strict mode, any failure raises an error.

    Each URL is requested once, and the task that downloads a log also writes it, so only download metadata is
    shuffled. The log is then copied for any other matches with the same URL. Records and returns every match's
    outcome. A failed download leaves an existing log and its record unchanged.
    """
    manifests = manifests.select("match_id", "telemetry_url")
    has_url = F.coalesce(F.col("telemetry_url") != "", F.lit(False))
    agg_exprs = F.min("match_id").alias("match_id"), F.count("*").alias("matches")
    logs = service.logs(
        manifests.filter(has_url).groupBy("telemetry_url").agg(*agg_exprs)
    )
    is_shared = F.expr("outcome = 'saved' AND matches > 1")
    url_results, metrics = materialize_and_measure(
        bronze.write_logs(logs), shared=F.count_if(is_shared)
    )
    url_lookup = url_results.withColumnRenamed("match_id", "first_match").drop(
        "matches"
    )
    match_results = salted_join(
        manifests.filter(has_url),
        url_lookup,
        url_results.select("telemetry_url", "matches"),
        ["match_id"],
    )
    if metrics["shared"]:
        source_logs = bronze.read_logs(url_results.filter(is_shared)).withColumnRenamed(
            "match_id", "first_match"
        )
        copy_targets = match_results.filter(
            "outcome = 'saved' AND match_id <> first_match"
        )
        bronze.write_logs(
            join_logs_to_matches(source_logs, copy_targets, "first_match")
        ).count()
    skipped_matches = manifests.filter(~has_url).withColumn("outcome", F.lit("no_url"))
    outcomes = match_results.drop("first_match").unionByName(
        skipped_matches, allowMissingColumns=True
    )
    downloads = bronze.record_requests(LOG_DOWNLOADS, outcomes)
    if strict and (first_failure := downloads.filter("outcome <> 'saved'").first()):
        raise RejectedInputError(
            f"The log of match {first_failure.match_id} could not be downloaded: {first_failure.outcome}"
        )
    return downloads


def ensure_logs(
    manifests: DataFrame, service: MatchService, bronze: BronzeLake
) -> DataFrame:
    """Download logs missing from the lake and return the manifests' successful download records, new and existing."""
    if (request_history := bronze.recorded_requests(LOG_DOWNLOADS, manifests)) is None:
        return fetch_telemetry(manifests, service, bronze).filter("outcome = 'saved'")
    join_keys = ["match_id", "telemetry_url"]
    existing_downloads = request_history.filter("outcome = 'saved'")
    new_downloads = fetch_telemetry(
        manifests.join(existing_downloads, join_keys, "left_anti"), service, bronze
    )
    return new_downloads.filter("outcome = 'saved'").unionByName(
        existing_downloads.join(manifests, join_keys, "left_semi")
    )


def read_telemetry(
    logs: DataFrame, warehouse: ParquetWarehouse, strict: bool = False
) -> DataFrame:
    """Parse raw logs into the `events` table, writing malformed files and elements with their text to `quarantine`.

    Returns the union of both tables. In strict mode, a malformed file raises an error and neither table changes.
    """

    def raise_on_bad_files(staged_tables: dict[str, DataFrame]) -> None:
        bad_files = (
            staged_tables["quarantine"]
            .filter("problem = 'bad_file'")
            .select(*logs.drop("body").columns)
        )
        if first_bad_file := bad_files.first():
            raise RejectedInputError(
                f"The log {first_bad_file.asDict()} is not a complete JSON array"
            )

    changes = {
        "events": Change.overwrite(parse_log_events(logs)),
        "quarantine": Change.overwrite(find_log_errors(logs)),
    }
    warehouse.publish(changes, raise_on_bad_files if strict else None)
    return warehouse.read("quarantine").unionByName(
        warehouse.read("events"), allowMissingColumns=True
    )
