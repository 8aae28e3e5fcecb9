"""Queries that replay a snapshot's tables through the streaming jobs. Each returns the job's final output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from matchlake.scratch import work_folder
from matchlake.sources.schemas import TABLES, prune_schema
from matchlake.sources.snapshot import SNAPSHOT_TIME, Snapshot
from matchlake.storage.match_lake import MatchLake
from matchlake.storage.warehouse import scratch_warehouse
from matchlake.streaming import feeds, ingestion, live


def stream_unique_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated events with their event time and date."""
    output_path = work_folder(spark, "events")
    _run(
        spark,
        ingestion.write_deduplicated_events(
            _read_table_stream(spark, folder, "telemetry_events"), output_path
        ),
    )
    schema = "match_id string, event_seq bigint, _T string, event_time timestamp, event_date date"
    return (
        spark.read.schema(schema)
        .parquet(output_path)
        .withColumnRenamed("_T", "event_type")
    )


def stream_manifest_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the manifest table after ingesting all pending files."""
    warehouse = scratch_warehouse(spark)
    files = _read_table_stream(spark, folder, "manifest_files")
    _run(
        spark,
        ingestion.manifest_upsert(files, Snapshot(spark, folder).manifests, warehouse),
    )
    return warehouse.read(ingestion.LIVE_MANIFESTS).drop("batch_id")


def stream_silver_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count per silver dataset for each match's latest log, computed from the stored objects."""
    lake = MatchLake(spark, work_folder(spark, "lake"))
    responses = _read_table_stream(spark, folder, "telemetry_responses")
    _run(
        spark,
        ingestion.silver_fanout(
            responses, Snapshot(spark, folder).manifests, lake, SNAPSHOT_TIME
        ),
    )
    return lake.recount().select("match_id", "dataset", "download_id", "row_count")


def stream_map_event_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return event counts per map in sliding ten-minute windows."""
    warehouse = scratch_warehouse(spark)
    events = _read_event_stream(spark, folder, "_D")
    _run(
        spark,
        live.map_event_rates(events, Snapshot(spark, folder).manifests, warehouse),
    )
    return warehouse.read(live.MAP_EVENT_RATES).drop("batch_id")


def stream_attack_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Return attacks joined to the damage events they caused."""
    output_path = work_folder(spark, "hits")
    events = _read_event_stream(
        spark, folder, "_D", "attackId", "weapon.itemId", "victim.name", "damage"
    )
    _run(spark, live.write_attack_hits(events, output_path))
    key_schema = "match_id string, attack_seq bigint, damage_seq bigint"
    return spark.read.schema(
        f"{key_schema}, weapon_id string, victim_name string, damage double"
    ).parquet(output_path)


def stream_player_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's latest position and kill and death counts."""
    warehouse = scratch_warehouse(spark)
    fields = (
        "elapsedTime",
        "character.name",
        "character.location",
        "character.health",
        "killer.name",
        "victim.name",
    )
    _run(
        spark, live.player_state(_read_event_stream(spark, folder, *fields), warehouse)
    )
    return warehouse.read(live.PLAYER_STATE)


def stream_combat_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's combat sessions."""
    warehouse = scratch_warehouse(spark)
    events = _read_event_stream(spark, folder, "_D", "attacker.name", "weapon.itemId")
    _run(spark, live.combat_sessions(events, warehouse))
    return warehouse.read(live.COMBAT_SESSIONS).drop("weapon_ids", "batch_id")


def _read_table_stream(
    spark: SparkSession, folder: str, table: str, *fields: str
) -> DataFrame:
    schema = prune_schema(TABLES[table], fields) if fields else TABLES[table]
    return feeds.replay_table(
        spark, Snapshot(spark, folder).path(table), schema, work_folder(spark, "feed")
    )


def _read_event_stream(spark: SparkSession, folder: str, *fields: str) -> DataFrame:
    """Stream all events with the schema pruned to the event keys, event type and given fields."""
    return _read_table_stream(
        spark, folder, "telemetry_events", "match_id", "event_seq", "_T", *fields
    )


def _run(spark: SparkSession, job: DataStreamWriter) -> None:
    feeds.run_available_now(spark, job, work_folder(spark, "checkpoint"))
