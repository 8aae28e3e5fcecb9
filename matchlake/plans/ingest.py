"""End-to-end pipeline from sampled match lists to serving tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.manifests import to_manifest_rows
from matchlake.operators.serving import MATCH_KEYS
from matchlake.plans.bronze import (
    MANIFEST_TABLE,
    extract_match_manifests,
    upsert_manifests,
)
from matchlake.plans.serving import load_serving_tables, summarize_served_matches
from matchlake.plans.silver import build_silver_lake
from matchlake.scratch import materialize
from matchlake.sources.match_service import MatchService
from matchlake.storage.bronze import BronzeLake
from matchlake.storage.silver import SilverLake
from matchlake.storage.warehouse import Warehouse, list_partitions


def ingest_samples_to_serving(
    samples: DataFrame,
    stored_events: DataFrame,
    service: MatchService,
    bronze: BronzeLake,
    silver: SilverLake,
    warehouse: Warehouse,
    run_time: datetime,
) -> DataFrame:
    """Run every stage with the same `run_time`, so a run that crosses midnight keeps a single ingest date.

    Returns one row per match with a manifest: whether it was inserted or updated, its event source and its served
    row count. Rejected matches and failed downloads are recorded in the bronze lake. A match stored on an earlier
    day keeps its original ingest date, so it is not duplicated in the serving tables.
    """
    outcomes = extract_match_manifests(samples, service, bronze, run_time)
    manifests = materialize(
        silver.under_first_dates(
            to_manifest_rows(outcomes.filter("outcome = 'written'"), run_time)
        )
    )
    actions = materialize(_classify_manifest_upserts(manifests, warehouse))
    upsert_manifests(manifests, warehouse)

    report = build_silver_lake(
        manifests, stored_events, service, bronze, silver, run_time
    )
    sources = materialize(report.select(*MATCH_KEYS, "source").distinct())
    load_serving_tables(
        silver, warehouse, run_time, sources.filter("source <> 'failed'")
    )

    row_counts = summarize_served_matches(
        warehouse, silver.datasets, list_partitions(sources, F.col("ingest_date"))
    )
    row_counts = row_counts.groupBy(*MATCH_KEYS).agg(
        F.sum("row_count").alias("served_rows")
    )
    return (
        actions.join(sources, list(MATCH_KEYS))
        .join(row_counts, list(MATCH_KEYS), "left")
        .select(*actions.columns, "source", "served_rows")
        .fillna({"served_rows": 0})
    )


def _classify_manifest_upserts(manifests: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Label each manifest 'updated' if its match is already in the manifest table, otherwise 'inserted'."""
    target = (
        warehouse.read(MANIFEST_TABLE)
        if warehouse.exists(MANIFEST_TABLE)
        else manifests.limit(0)
    )
    existing = target.select("match_id", F.lit("updated").alias("manifest_action"))
    incoming = manifests.select("match_id", "telemetry_url", "ingest_date")
    return incoming.join(existing, "match_id", "left").fillna(
        {"manifest_action": "inserted"}
    )
