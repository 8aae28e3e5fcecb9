"""Load the typed serving tables."""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.datasets import Dataset
from matchlake.errors import MissingSourceError
from matchlake.functions.times import ingest_date_of
from matchlake.operators.serving import (
    MATCH_KEYS,
    cross_join_datasets,
    serve_events,
    to_serving_rows,
    stamp_ingest_date,
    with_ingest_date,
)
from matchlake.scratch import materialize_and_measure
from matchlake.session import run_concurrently
from matchlake.storage.match_lake import MatchLake
from matchlake.storage.silver import LEDGER_KEYS, SilverLake
from matchlake.storage.warehouse import Change, Partitions, Warehouse, list_partitions


def load_serving_tables(
    silver: SilverLake,
    warehouse: Warehouse,
    run_time: datetime,
    matches: DataFrame | None = None,
    append: bool = False,
) -> dict[str, int]:
    """Load every dataset for the run date, publish all tables atomically and return the rows loaded per table.

    `matches` restricts the load to its `match_id` values, using its `ingest_date` column if present. By default,
    all matches in the lake for the run date are loaded. Rows for each loaded date and match are replaced, making
    the load idempotent, unless `append` is set. Raises `MissingSourceError` if a match is missing a dataset; empty
    datasets are allowed.
    """
    dates = [ingest_date_of(run_time)]
    if matches is not None and "ingest_date" in matches.columns:
        dates = list_partitions(matches, F.col("ingest_date")) or dates
    matches_to_load, covers_all_matches = _get_matches_to_load(silver, dates, matches)

    def build_change(name: str) -> Change:
        silver_rows = silver.read(
            name, dates, None if covers_all_matches else matches_to_load
        )
        serving_rows = to_serving_rows(silver_rows, silver.datasets[name], run_time)
        change = (
            Change.append(serving_rows)
            if append
            else Change.replace(serving_rows, matches_to_load)
        )
        return change.within(dates[0] if len(dates) == 1 else F.col("ingest_date"))

    return warehouse.publish(_plan_dataset_changes(silver, build_change))


def serve_match_lake(
    manifests: DataFrame, lake: MatchLake, warehouse: Warehouse, run_time: datetime
) -> DataFrame:
    """Load each manifest's match from the objects under its ingest date and publish all tables atomically.

    Objects are located by path. Returns the served row count and latest timestamp per manifest and dataset.
    A match with a missing object is skipped entirely and gets the `outcome` 'missing_source'.
    """
    match_keys = with_ingest_date(manifests, run_time).select(*MATCH_KEYS)
    complete_matches = lake.locate(match_keys)
    entries = lake.ledger(list_partitions(complete_matches, F.col("ingest_date")))

    def build_change(name: str) -> Change:
        stored_types = entries.filter(
            (F.col("dataset") == name) & F.isnotnull("stored_types")
        )
        silver_rows = lake.read_objects(
            name, complete_matches.join(stored_types, list(MATCH_KEYS), "left")
        )
        return Change.replace(
            to_serving_rows(silver_rows, lake.datasets[name], run_time),
            complete_matches,
        ).within(F.col("ingest_date"))

    warehouse.publish(_plan_dataset_changes(lake, build_change))
    outcomes = match_keys.join(
        complete_matches.withColumn("outcome", F.lit("loaded")),
        list(MATCH_KEYS),
        "left",
    )
    return (
        cross_join_datasets(outcomes, lake.datasets)
        .join(
            summarize_served_matches(warehouse, lake.datasets),
            list(LEDGER_KEYS),
            "left",
        )
        .fillna({"outcome": "missing_source", "row_count": 0})
        .select("match_id", "dataset", "ingest_date", "outcome", "row_count", "last_at")
    )


def load_configured_datasets(
    events: DataFrame,
    datasets: Mapping[str, Dataset],
    warehouse: Warehouse,
    run_time: datetime,
) -> dict[str, int]:
    """Load serving tables directly from stored events. Use this to backfill a newly configured dataset."""
    match_keys = stamp_ingest_date(events.select("match_id").distinct(), run_time)
    changes = {
        name: Change.replace(
            serve_events(events, dataset, run_time), match_keys
        ).within(ingest_date_of(run_time))
        for name, dataset in datasets.items()
    }
    return warehouse.publish(changes)


def summarize_served_matches(
    warehouse: Warehouse, datasets: Mapping[str, Dataset], dates: Partitions = None
) -> DataFrame:
    """Return the served row count, non-null zone count and `ingested_at` range per dataset, match and date."""
    tables = []
    for name, dataset in datasets.items():
        zone_flags = (
            f"int(`{column.name}` IS NOT NULL)"
            for column in dataset.columns
            if column.source.endswith(".zone")
        )
        columns = (
            f"'{name}' AS dataset",
            *MATCH_KEYS,
            "ingested_at",
            f"{' + '.join(zone_flags) or 0} AS zones",
        )
        tables.append(warehouse.read(name, dates).selectExpr(*columns))
    return (
        reduce(DataFrame.union, tables)
        .groupBy("dataset", *MATCH_KEYS)
        .agg(
            F.count("*").alias("row_count"),
            F.sum("zones").alias("zone_values"),
            F.min("ingested_at").alias("first_at"),
            F.max("ingested_at").alias("last_at"),
        )
    )


def _plan_dataset_changes(
    silver: SilverLake, build_change: Callable[[str], Change]
) -> dict[str, Change]:
    """Build the changes for all datasets concurrently, since listing each dataset's files runs a separate job."""
    with silver.tables.folder.listing_options():
        return run_concurrently(
            silver.spark,
            {name: partial(build_change, name) for name in silver.datasets},
        )


def _get_matches_to_load(
    silver: SilverLake, dates: list[str], matches: DataFrame | None
) -> tuple[DataFrame, bool]:
    """Return the matches to load with their ingest dates, and whether they cover all matches on `dates`.

    Raises `MissingSourceError` if a requested match is missing a dataset, or if an unfiltered load finds no data.
    """
    entries = silver.ledger(dates).select(
        *LEDGER_KEYS, F.lit(matches is None).alias("wanted")
    )
    if matches is not None:
        requested = matches.select("match_id", F.lit(True).alias("wanted"))
        entries = entries.unionByName(requested, allowMissingColumns=True)
    missing_dataset = F.get(
        F.array_except(F.lit(list(silver.datasets)), F.collect_set("dataset")), 0
    ).alias("lacks")
    ingest_dates = F.collect_set("ingest_date").alias("dates")
    match_status, metrics = materialize_and_measure(
        entries.groupBy("match_id").agg(
            F.bool_or("wanted").alias("wanted"), missing_dataset, ingest_dates
        ),
        wanted=F.count_if("wanted"),
        others=F.count_if(~F.col("wanted")),
        gap=F.min(
            F.when(F.col("wanted"), F.concat("lacks", F.lit(" of match "), "match_id"))
        ),
    )
    if metrics["gap"] or (matches is None and not metrics["wanted"]):
        raise MissingSourceError(
            f"The silver lake lacks {metrics['gap'] or 'all data'} for {', '.join(dates)}"
        )
    return (
        match_status.filter("wanted").selectExpr(
            "match_id", "explode(dates) AS ingest_date"
        ),
        not metrics["others"],
    )
