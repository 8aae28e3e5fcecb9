"""Split event logs into the silver datasets."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.times import ingest_date_of
from matchlake.operators.events import count_events, filter_by_type
from matchlake.operators.joins import filter_wanted_matches
from matchlake.operators.logs import parse_log_events
from matchlake.operators.serving import (
    MATCH_KEYS,
    cross_join_datasets,
    stamp_ingest_date,
)
from matchlake.plans.bronze import ensure_logs, fetch_telemetry
from matchlake.scratch import materialize, materialize_and_measure
from matchlake.sources.match_service import MatchService
from matchlake.storage.bronze import BronzeLake
from matchlake.storage.silver import LEDGER_KEYS, SilverLake


def write_stored_matches(
    events: DataFrame, silver: SilverLake, run_time: datetime
) -> DataFrame:
    """Write every match in `events` under the run's ingest date and return the ledger entries."""
    return silver.write(events, stamp_ingest_date(count_events(events), run_time))


def build_silver_lake(
    manifests: DataFrame,
    stored_events: DataFrame,
    service: MatchService,
    bronze: BronzeLake,
    silver: SilverLake,
    run_time: datetime,
) -> DataFrame:
    """Write the silver datasets for each manifest's match, downloading only logs that are not already stored.

    Returns the `source` ('stored' or 'downloaded') and `row_count` per match and dataset. A match whose log is
    unavailable is marked 'failed' with a null count and does not block the others. A match already in the lake
    under an earlier ingest date is overwritten under that date.
    """
    manifest_matches = stamp_ingest_date(
        manifests.select("match_id", "telemetry_url", F.lit(True).alias("wanted")),
        run_time,
    )
    all_matches = silver.under_first_dates(manifest_matches).join(
        count_events(stored_events), "match_id", "full"
    )
    all_matches = materialize(all_matches.fillna({"wanted": False}))
    requested = all_matches.filter("wanted")
    stored = requested.filter("event_count IS NOT NULL")
    downloads = ensure_logs(requested.filter("event_count IS NULL"), service, bronze)

    events = filter_wanted_matches(stored_events, all_matches).unionByName(
        materialize_dataset_events(bronze.read_logs(downloads), silver)
    )
    downloaded = _select_downloaded_matches(downloads).join(
        requested.select(*MATCH_KEYS), "match_id"
    )
    ledger_entries = silver.write(
        events, stored.unionByName(downloaded, allowMissingColumns=True)
    )

    source = F.when(F.col("event_count").isNotNull(), "stored").when(
        F.col("row_count").isNotNull(), "downloaded"
    )
    return (
        cross_join_datasets(requested, silver.datasets)
        .join(ledger_entries, list(LEDGER_KEYS), "left")
        .select(
            "match_id",
            "dataset",
            "ingest_date",
            source.otherwise("failed").alias("source"),
            "row_count",
        )
    )


def resume_silver_run(
    events: DataFrame, silver: SilverLake, run_time: datetime
) -> DataFrame:
    """Write and return the matches that earlier attempts of this run did not complete.

    Progress is read from the ledger only. Completed matches are skipped and partially written ones are overwritten.
    """
    completed = silver.finished_matches(ingest_date_of(run_time)).withColumn(
        "wanted", F.lit(False)
    )
    matches = stamp_ingest_date(count_events(events), run_time).join(
        completed, list(MATCH_KEYS), "left"
    )
    matches, metrics = materialize_and_measure(
        matches.fillna({"wanted": True}), unfinished=F.count_if("wanted")
    )
    pending = matches.filter("wanted").drop("wanted")
    if metrics["unfinished"]:
        silver.write(filter_wanted_matches(events, matches), pending)
    return pending


def replace_reissued_matches(
    manifests: DataFrame,
    service: MatchService,
    bronze: BronzeLake,
    silver: SilverLake,
    run_time: datetime,
) -> DataFrame:
    """Rewrite the run date's matches from the service's current logs and return the ledger entries.

    If the new log has no rows for a dataset, the match's existing rows in it are removed. Matches without an
    available log are left unchanged.
    """
    existing = manifests.join(
        silver.ledger(ingest_date_of(run_time)), "match_id", "left_semi"
    )
    reissued = fetch_telemetry(existing, service, bronze).filter("outcome = 'saved'")
    matches = stamp_ingest_date(_select_downloaded_matches(reissued), run_time)
    return silver.write(
        materialize_dataset_events(bronze.read_logs(reissued), silver), matches
    )


def materialize_dataset_events(logs: DataFrame, silver: SilverLake) -> DataFrame:
    """Parse raw logs and materialize the events used by the lake's datasets, to avoid reparsing per dataset."""
    return materialize(
        filter_by_type(
            parse_log_events(logs),
            *{dataset.tag for dataset in silver.datasets.values()}
        )
    )


def _select_downloaded_matches(downloads: DataFrame) -> DataFrame:
    return downloads.selectExpr(
        "match_id", "download_id", "element_count AS event_count"
    )
