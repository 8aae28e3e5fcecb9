"""Silver lake maintenance: small-file compaction and reconciliation against the serving tables."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.errors import RowCountError
from matchlake.functions.paths import partition
from matchlake.functions.times import ingest_date_of
from matchlake.plans.serving import summarize_served_matches
from matchlake.scratch import materialize
from matchlake.sources.schemas import TEXT, struct
from matchlake.storage.match_lake import MatchLake
from matchlake.storage.silver import LEDGER_KEYS, SilverLake
from matchlake.storage.warehouse import Warehouse


def compact_silver_files(
    lake: MatchLake,
    dataset: str,
    before: datetime | None = None,
    rows_per_file: int = 5_000_000,
) -> DataFrame:
    """Compact a dataset's per-match objects by ingest date and return statistics for each non-empty date.

    Readers switch to the compacted copy atomically, and only after its counts match the ledger. The source objects
    are retained, so the dataset stays fully readable if the job is interrupted. Already compacted matches are
    skipped, as are ingest dates on or after the date of `before`.
    """
    entries = (
        lake.ledger()
        .filter(F.col("dataset") == dataset)
        .filter("copy IS NULL AND row_count > 0")
    )
    if before is not None:
        entries = entries.filter(F.col("ingest_date") < ingest_date_of(before))
    expected_counts = entries.groupBy("ingest_date").agg(
        F.count("*").alias("matches"),
        F.sum("row_count").alias("rows"),
        F.count("*").alias("files_before"),
    )
    copy_id = uuid.uuid4().hex
    folder = lake.copy_folder(dataset, copy_id)
    _write_compacted(
        lake.read_objects(dataset, entries), expected_counts, rows_per_file, folder
    )

    compacted = lake.spark.read.schema(
        struct(match_id=TEXT, ingest_date=TEXT, date=TEXT)
    ).parquet(folder)
    report = materialize(
        _compute_partition_stats(compacted).join(expected_counts, "ingest_date", "full")
    )
    if mismatch := report.filter(
        "NOT (match_count <=> matches AND row_count <=> rows)"
    ).first():
        raise RowCountError(
            f"The compacted copy of {dataset} differs on {mismatch.ingest_date}: {mismatch}"
        )
    lake.record(entries.withColumn("copy", F.lit(copy_id)))
    return report.select(
        "ingest_date", "match_count", "row_count", "files_before", "files_after"
    )


def audit_serving_tables(silver: SilverLake, warehouse: Warehouse) -> DataFrame:
    """Reconcile ledger and serving table row counts per match, dataset and date.

    The `verdict` is 'equal', 'unloaded' (never loaded into the serving table), 'orphaned' (served but missing from
    the ledger) or 'different' (e.g. after a reissued log or an append load).
    """
    ledger_counts = silver.ledger().select(
        *LEDGER_KEYS, F.col("row_count").alias("lake_rows")
    )
    served_counts = summarize_served_matches(warehouse, silver.datasets).select(
        *LEDGER_KEYS, F.col("row_count").alias("served_rows")
    )
    verdict = (
        F.when(F.col("lake_rows").isNull(), "orphaned")
        .when(F.col("lake_rows") == F.col("served_rows"), "equal")
        .when(F.col("served_rows") == 0, "unloaded")
        .otherwise("different")
    )
    return (
        ledger_counts.join(served_counts, list(LEDGER_KEYS), "full")
        .fillna({"served_rows": 0})
        .withColumn("verdict", verdict)
    )


def _write_compacted(
    df: DataFrame, partition_sizes: DataFrame, rows_per_file: int, folder: str
) -> None:
    """Hash each date's rows into a size-based number of files, so one task need not write a large date or match."""
    num_files = F.least("files_before", F.ceil(F.col("rows") / rows_per_file))
    # The map has one entry per ingest date.
    num_files_by_date = partition_sizes.select(
        F.map_from_entries(F.collect_list(F.struct("ingest_date", num_files)))
    ).scalar()
    salted = df.withColumn(
        "_file",
        F.pmod(F.xxhash64(*df.columns), num_files_by_date[F.col("ingest_date")]),
    )
    compacted = (
        salted.repartition("ingest_date", "_file")
        .select(*df.columns, partition("ingest_date").alias("date"))
        .sortWithinPartitions("date", "match_id")
    )
    compacted.write.partitionBy("date").parquet(folder)


def _compute_partition_stats(df: DataFrame) -> DataFrame:
    counts_by_file = df.groupBy(
        "ingest_date", "match_id", F.col("_metadata.file_path").alias("file")
    ).count()
    return counts_by_file.groupBy("ingest_date").agg(
        F.count_distinct("match_id").alias("match_count"),
        F.sum("count").alias("row_count"),
        F.count_distinct("file").alias("files_after"),
    )
