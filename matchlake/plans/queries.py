"""Batch jobs that run against a snapshot folder. Each run writes under a new path in the shared work folder."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.datasets import REMEDY_USE_CONFIG, STANDARD, load_datasets
from matchlake.functions.paths import has_only_safe_chars, manifest_path
from matchlake.operators import documents, events, flatten
from matchlake.operators.games import nested_to_json
from matchlake.operators.joins import join_logs_to_matches, filter_by_matches
from matchlake.operators.logs import get_latest_logs
from matchlake.operators.samples import get_distinct_matches
from matchlake.operators.serving import with_ingest_date
from matchlake.plans import (
    bronze,
    catalogue,
    explore,
    ingest,
    maintenance,
    serving,
    silver,
)
from matchlake.scratch import materialize, work_folder
from matchlake.session import repartition_across_cluster
from matchlake.sources.catalogue_service import CatalogueService
from matchlake.sources.files import (
    parse_file_number,
    read_game_records,
    read_json_files,
    read_manifest_files,
)
from matchlake.sources.snapshot import SNAPSHOT_TIME, Snapshot
from matchlake.sources.transport import RecordedTransport
from matchlake.storage.bronze import BronzeLake
from matchlake.storage.folders import Folder
from matchlake.storage.match_lake import MatchLake
from matchlake.storage.objects import write_text_objects
from matchlake.storage.silver import PackedLake
from matchlake.storage.warehouse import Change, ParquetWarehouse, scratch_warehouse

_RECORDED_PAGE_SIZE = 100


def fetch_match_details(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch each sampled match's document and return the request outcome and document size."""
    snapshot = Snapshot(spark, folder)
    fetched = bronze.fetch_match_details(
        get_distinct_matches(snapshot.samples),
        snapshot.service,
        _create_bronze_lake(spark),
    )
    return fetched.withColumn("body_bytes", F.octet_length("body").cast("bigint")).drop(
        "body"
    )


def extract_match_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each sampled match's manifest, or report why none was written."""
    snapshot = Snapshot(spark, folder)
    outcomes = bronze.extract_match_manifests(
        snapshot.samples, snapshot.service, _create_bronze_lake(spark), SNAPSHOT_TIME
    )
    return outcomes.select(
        "match_id", "outcome", "telemetry_url", "map_name", "game_mode"
    )


def validate_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each manifest file with the first validation rule it fails, if any."""
    results = bronze.quarantine_invalid_manifests(
        Snapshot(spark, folder).manifest_files, _create_bronze_lake(spark)
    )
    return results.select("file_id", "match_id", "telemetry_url", "reject_reason")


def load_manifest_table(spark: SparkSession, folder: str) -> DataFrame:
    """Archive pending manifests as files, load those files and return the updated manifest table."""
    snapshot = Snapshot(spark, folder)
    files = read_manifest_files(
        spark, _archive_bodies(snapshot.manifest_files, "file_id"), numbered=True
    )
    return bronze.load_manifest_table(
        files,
        _create_bronze_lake(spark),
        _copy_manifests_to_warehouse(snapshot),
        SNAPSHOT_TIME,
    )


def fetch_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Download each manifest's log and return the outcomes."""
    snapshot = Snapshot(spark, folder)
    return bronze.fetch_telemetry(
        snapshot.manifests, snapshot.service, _create_bronze_lake(spark)
    ).drop("telemetry_url")


def read_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the downloaded logs as files, parse those files and return the main fields of each event."""
    archive = _archive_bodies(
        Snapshot(spark, folder).log_responses.filter("status = 200"), "download_id"
    )
    logs = read_json_files(spark, archive).select(
        parse_file_number().alias("download_id"), "body"
    )
    return bronze.read_telemetry(logs, scratch_warehouse(spark)).selectExpr(
        "download_id",
        "event_seq",
        "problem",
        "_T AS event_type",
        "_D AS event_time_text",
        "elapsedTime AS elapsed_time",
        "character.name AS character_name",
        "character.location.x AS location_x",
        "character.zone",
        "attackId AS attack_id",
        "damage",
        "vehicle.feulPercent AS fuel_percent",
    )


def flatten_match(spark: SparkSession, folder: str) -> DataFrame:
    """Return each match record's known fields. Write all leaf fields, including unknown ones, to a flat table."""
    latest_docs = _materialize_latest_documents(spark, folder)
    _publish(
        spark,
        "matches",
        flatten.flatten_records(flatten.extract_match_records(latest_docs)),
    )
    return documents.matches(latest_docs)


def match_participants(spark: SparkSession, folder: str) -> DataFrame:
    """Return each participant's known fields. Write all leaf fields, including unknown ones, to a flat table."""
    latest_docs = _materialize_latest_documents(spark, folder)
    _publish(
        spark,
        "participants",
        flatten.flatten_participants(
            flatten.extract_item_records(latest_docs, "participant")
        ),
    )
    return documents.extract_participants(latest_docs)


def match_rosters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each roster's known fields. Write all leaf fields, including unknown ones, to a flat table."""
    latest_docs = _materialize_latest_documents(spark, folder)
    _publish(
        spark,
        "rosters",
        flatten.flatten_rosters(flatten.extract_item_records(latest_docs, "roster")),
    )
    return documents.extract_rosters(latest_docs)


def match_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each asset's known fields. Write all leaf fields, including unknown ones, to a flat table."""
    latest_docs = _materialize_latest_documents(spark, folder)
    _publish(
        spark,
        "assets",
        flatten.flatten_assets(flatten.extract_item_records(latest_docs, "asset")),
    )
    return documents.extract_assets(latest_docs)


def flatten_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten every manifest's log into one wide table, with a column for each leaf field found in any event."""
    snapshot = Snapshot(spark, folder)
    logs = join_logs_to_matches(
        get_latest_logs(snapshot.log_responses), snapshot.manifests, "telemetry_url"
    )
    flattened = _publish(
        spark, "events", flatten.flatten_records(flatten.extract_event_records(logs))
    )
    return flattened.toDF(*(name.replace(".", "__") for name in flattened.columns))


def explore_sampled_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the documents and logs of each sample's first two matches."""
    snapshot = Snapshot(spark, folder)
    return explore.explore_sampled_matches(
        snapshot.samples, snapshot.service, scratch_warehouse(spark)
    )


def deduplicate_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Write deduplicated events with all columns and return how many times each was delivered and logged."""
    deduplicated = _publish(
        spark, "events", events.deduplicate(Snapshot(spark, folder).events)
    )
    return deduplicated.select(
        "match_id",
        "event_seq",
        F.col("_T").alias("event_type"),
        "row_count",
        "times_logged",
    )


def build_silver_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Build the silver lake and return the row count and event source per manifest and dataset."""
    snapshot = Snapshot(spark, folder)
    root = work_folder(spark, "lake")
    bronze_lake = BronzeLake(spark, root)
    silver_lake = MatchLake(spark, root)
    return silver.build_silver_lake(
        snapshot.manifests,
        snapshot.events,
        snapshot.service,
        bronze_lake,
        silver_lake,
        SNAPSHOT_TIME,
    )


def replace_reissued_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Reprocess reissued logs and return each stored match's silver row counts before and after."""
    snapshot = Snapshot(spark, folder)
    root = work_folder(spark, "lake")
    bronze_lake = BronzeLake(spark, root)
    silver_lake = MatchLake(spark, root)
    silver.write_stored_matches(snapshot.events, silver_lake, SNAPSHOT_TIME)
    counts_before = materialize(
        silver_lake.recount().select(
            "match_id", "dataset", F.col("row_count").alias("rows_before")
        )
    )
    silver.replace_reissued_matches(
        snapshot.manifests, snapshot.service, bronze_lake, silver_lake, SNAPSHOT_TIME
    )
    return counts_before.join(
        silver_lake.recount(), ["match_id", "dataset"]
    ).selectExpr(
        "match_id",
        "dataset",
        "download_id IS NOT NULL AS replaced",
        "rows_before",
        "row_count AS rows_after",
    )


def read_silver_by_path(spark: SparkSession, folder: str) -> DataFrame:
    """Write each match's vehicle ride events under its manifest's ingest date, then discover them by path alone."""
    snapshot = Snapshot(spark, folder)
    lake = _create_match_lake(spark, "log_vehicle_ride")
    manifests = snapshot.manifests.filter(
        has_only_safe_chars("match_id") & has_only_safe_chars("ingest_date")
    )
    lake.write(
        filter_by_matches(snapshot.events, manifests),
        manifests.join(events.count_events(snapshot.events), "match_id"),
    )
    return lake.list_objects().select(
        "match_id",
        "ingest_date",
        "silver_path",
        manifest_path().alias("manifest_path"),
        "row_count",
    )


def compact_silver_files(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the player positions dataset and return the file counts per ingest date before and after."""
    snapshot = Snapshot(spark, folder)
    lake = _create_match_lake(spark, "player_positions")
    positions = events.filter_by_type(snapshot.events, events.POSITION)
    lake.write(positions, _count_events_with_ingest_date(positions, snapshot))
    return maintenance.compact_silver_files(lake, "player_positions")


def load_serving_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load all stored events through the silver lake into the serving tables and summarize them per match."""
    lake = PackedLake(spark, work_folder(spark, "lake"))
    warehouse = scratch_warehouse(spark)
    ledger_entries = silver.write_stored_matches(
        Snapshot(spark, folder).events, lake, SNAPSHOT_TIME
    )
    serving.load_serving_tables(lake, warehouse, SNAPSHOT_TIME, ledger_entries)
    return serving.summarize_served_matches(warehouse, lake.datasets)


def serve_match_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Load the serving tables from a lake with one object per match and dataset; report per manifest and dataset."""
    snapshot = Snapshot(spark, folder)
    lake = MatchLake(spark, work_folder(spark, "lake"))
    lake.write(
        snapshot.events, _count_events_with_ingest_date(snapshot.events, snapshot)
    )
    return serving.serve_match_lake(
        snapshot.manifests, lake, scratch_warehouse(spark), SNAPSHOT_TIME
    )


def load_configured_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return `log_remedy_use`, a serving table defined entirely by a configuration file."""
    datasets = load_datasets(REMEDY_USE_CONFIG)
    warehouse = scratch_warehouse(spark)
    serving.load_configured_datasets(
        Snapshot(spark, folder).events, datasets, warehouse, SNAPSHOT_TIME
    )
    return warehouse.read("log_remedy_use")


def ingest_samples_to_serving(spark: SparkSession, folder: str) -> DataFrame:
    """Run the end-to-end pipeline on the sampled matches and return the result per match."""
    snapshot = Snapshot(spark, folder)
    root = work_folder(spark, "lake")
    return ingest.ingest_samples_to_serving(
        snapshot.samples,
        snapshot.events,
        snapshot.service,
        BronzeLake(spark, root),
        PackedLake(spark, root),
        _copy_manifests_to_warehouse(snapshot),
        SNAPSHOT_TIME,
    )


def fetch_game_records(spark: SparkSession, folder: str) -> DataFrame:
    """Replay recorded runs chronologically against one catalogue and return fetch and catalogue metrics per run."""
    responses = Snapshot(spark, folder).read("game_responses")
    warehouse = scratch_warehouse(spark)

    def replay_run(micros: int | None) -> DataFrame:
        run_at = F.timestamp_micros(F.lit(micros).cast("bigint"))
        run_responses = responses.filter(
            (F.col("run_at") == run_at) & (F.col("page_limit") == _RECORDED_PAGE_SIZE)
        )
        transport = RecordedTransport(
            run_responses, key="page_offset", answer_id="response_id"
        )
        service = CatalogueService(
            "",
            client_id="",
            token="",
            transport=transport,
            page_size=_RECORDED_PAGE_SIZE,
        )
        return catalogue.refresh_game_catalogue(spark, service, warehouse).select(
            run_at.alias("run_at"), "*"
        )

    reports = [
        replay_run(micros)
        for (micros,) in sorted(
            responses.select(F.unix_micros("run_at")).distinct().collect()
        )
    ]
    return reduce(DataFrame.union, reports) if reports else replay_run(None).limit(0)


def build_game_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Build and return the catalogue of all fetched game records, with nested lists serialized as JSON."""
    records = read_game_records(
        spark, Snapshot(spark, folder).path("game_records"), "parquet"
    )
    warehouse = scratch_warehouse(spark)
    if catalogue.build_game_catalogue(records, warehouse):
        return warehouse.read(catalogue.CATALOGUE_TABLE)
    return nested_to_json(records)


def upsert_game_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the game records as two batches in arrival order and return the current games table."""
    records = Snapshot(spark, folder).games
    warehouse = scratch_warehouse(spark)
    median_id = records.agg(F.percentile_approx("record_id", 0.5)).first()[0]
    for batch_filter in (
        F.col("record_id") <= median_id,
        F.col("record_id") > median_id,
    ):
        catalogue.upsert_game_catalogue(records.filter(batch_filter), warehouse)
    return warehouse.read(catalogue.CURRENT_GAMES_TABLE)


def _archive_bodies(bodies: DataFrame, number: str) -> str:
    """Write each row's `body` to a file in a new folder and return the folder's URI.

    Files are named by the ID column given in `number`. A null body produces an empty file.
    """
    archive = Folder(bodies.sparkSession, work_folder(bodies.sparkSession, "archive"))
    archive.create()
    files = bodies.selectExpr(
        number, f"{number} || '.json' AS path", "coalesce(body, '') AS body"
    )
    write_text_objects(files, archive).count()
    return archive.uri


def _materialize_latest_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the latest documents, since validating and shuffling them costs more than the downstream work."""
    return materialize(Snapshot(spark, folder).documents)


def _count_events_with_ingest_date(
    stored_events: DataFrame, snapshot: Snapshot
) -> DataFrame:
    dates = snapshot.manifests.select("match_id", "ingest_date")
    return with_ingest_date(
        events.count_events(stored_events).join(dates, "match_id", "left"),
        SNAPSHOT_TIME,
    )


def _create_bronze_lake(spark: SparkSession) -> BronzeLake:
    return BronzeLake(spark, work_folder(spark, "lake"))


def _create_match_lake(spark: SparkSession, dataset: str) -> MatchLake:
    return MatchLake(spark, work_folder(spark, "lake"), {dataset: STANDARD[dataset]})


def _publish(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    return scratch_warehouse(spark).save(table, Change.overwrite(rows))


def _copy_manifests_to_warehouse(snapshot: Snapshot) -> ParquetWarehouse:
    """Copy the manifest table to a scratch warehouse for jobs that update it, since snapshots are immutable."""
    warehouse = scratch_warehouse(snapshot.spark)
    warehouse.publish({bronze.MANIFEST_TABLE: Change.overwrite(snapshot.manifests)})
    return warehouse
