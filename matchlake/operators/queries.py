"""Read-only queries over a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.datasets import STANDARD
from matchlake.operators import (
    documents,
    events,
    logs,
    manifests,
    samples,
    serving,
    shapes,
)
from matchlake.session import repartition_across_cluster
from matchlake.sources.snapshot import SNAPSHOT_TIME, Snapshot


def player_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's position over time."""
    return _serve_dataset(spark, folder, "player_positions")


def game_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current and announced safe zones over time."""
    return _serve_dataset(spark, folder, "game_state")


def log_item_pickup(spark: SparkSession, folder: str) -> DataFrame:
    """Return item pickup events with player, item, location and time."""
    return _serve_dataset(spark, folder, "log_item_pickup")


def log_item_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Return item drop events with player, item, location and time."""
    return _serve_dataset(spark, folder, "log_item_drop")


def log_vehicle_ride(spark: SparkSession, folder: str) -> DataFrame:
    """Return vehicle entry events with player and vehicle state."""
    return _serve_dataset(spark, folder, "log_vehicle_ride")


def log_vehicle_leave(spark: SparkSession, folder: str) -> DataFrame:
    """Return vehicle exit events with distance and top speed."""
    return _serve_dataset(spark, folder, "log_vehicle_leave")


def log_player_attack(spark: SparkSession, folder: str) -> DataFrame:
    """Return attack events with attacker and weapon."""
    return _serve_dataset(spark, folder, "log_player_attack")


def log_player_take_damage(spark: SparkSession, folder: str) -> DataFrame:
    """Return damage events with attacker, victim and cause."""
    return _serve_dataset(spark, folder, "log_player_take_damage")


def dataset_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that each manifest's stored events would produce in each dataset, without writing them."""
    snapshot = Snapshot(spark, folder)
    return serving.count_dataset_rows(
        snapshot.events, snapshot.manifests.select("match_id"), STANDARD
    )


def kill_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return all kill events. The table is read with its stored schema, so missing fields produce no column."""
    return events.extract_kill_events(
        spark.read.parquet(Snapshot(spark, folder).path("telemetry_events"))
    )


def event_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count events by match and type."""
    return events.count_events_by_type(Snapshot(spark, folder).events)


def top_event_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent event types per match."""
    return events.top_event_types(Snapshot(spark, folder).events)


def first_kills(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five kills per match."""
    return events.first_kills(Snapshot(spark, folder).events)


def sample_match_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the match entries of every saved sample, in list order."""
    return samples.extract_match_ids(Snapshot(spark, folder).samples)


def first_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first two match entries of every saved sample, for exploratory analysis."""
    return samples.get_first_matches(Snapshot(spark, folder).samples)


def build_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Build a manifest from each saved document, whether or not its match appears in a sample."""
    return manifests.build_manifests(Snapshot(spark, folder).documents)


def match_asset_refs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's asset references, showing which are unresolved."""
    return documents.extract_asset_refs(Snapshot(spark, folder).documents)


def pending_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Return the manifests whose logs have not been downloaded yet."""
    snapshot = Snapshot(spark, folder)
    return manifests.find_pending_telemetry(snapshot.manifests, snapshot.events)


def json_structure(spark: SparkSession, folder: str) -> DataFrame:
    """Return the JSON paths and types in every match document and event log."""
    snapshot = Snapshot(spark, folder)
    matches = snapshot.match_responses.selectExpr(
        "'match' AS source", "response_id AS doc_id", "status", "body"
    )
    downloads = snapshot.log_responses.selectExpr(
        "'telemetry' AS source", "download_id AS doc_id", "status", "body"
    )
    return shapes.describe_json_structure(
        matches.union(downloads).filter("status = 200").drop("status")
    )


def telemetry_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fields of each event type in the raw logs, with their first-seen and last-seen dates."""
    return shapes.detect_schema_drift(
        repartition_across_cluster(
            logs.get_latest_logs(Snapshot(spark, folder).log_responses), "download_id"
        )
    )


def _serve_dataset(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    return serving.serve_events(
        Snapshot(spark, folder).events, STANDARD[dataset], SNAPSHOT_TIME
    )
