"""The silver lake: events split into flat Parquet datasets, overwritten by ingest date and match.

Two layouts share one interface. `MatchLake` stores one object per dataset and match, which external tools can fetch
by path. `PackedLake` stores many matches per file, which suits bulk loads and backfills.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.datasets import STANDARD, Dataset
from matchlake.functions.numbers import sum_or_zero
from matchlake.operators.events import filter_by_type
from matchlake.operators.joins import salted_join, filter_by_matches
from matchlake.operators.serving import MATCH_KEYS, count_dataset_rows, to_silver_rows
from matchlake.scratch import materialize, materialize_and_measure
from matchlake.session import empty_table, session_options
from matchlake.sources.schemas import LONG, TEXT, struct
from matchlake.storage.warehouse import Change, ParquetWarehouse, Partitions

LEDGER = "ledger"
LEDGER_KEYS = (*MATCH_KEYS, "dataset")

# Materializing an event costs several times as much as scanning it, so copy at most this fraction of a write's rows.
_MAX_COPIED_FRACTION = 0.25


class SilverLake(ABC):
    """Base class for silver storage, with one ledger entry per fully written match, ingest date and dataset.

    The ledger is written last. It distinguishes an empty dataset from a missing one, and a completed match from a
    partially written one.
    """

    ledger_schema = struct(
        match_id=TEXT, ingest_date=TEXT, download_id=LONG, dataset=TEXT, row_count=LONG
    )

    def __init__(
        self, spark: SparkSession, tables_folder: str, datasets: Mapping[str, Dataset]
    ):
        self.spark = spark
        self.tables = ParquetWarehouse(spark, tables_folder)
        self.datasets = datasets

    @abstractmethod
    def write(self, events: DataFrame, matches: DataFrame) -> DataFrame:
        """Overwrite every dataset for `matches` with their `events`, and return the new ledger entries.

        `matches` has one row per `match_id`, with its `ingest_date`, its `event_count` and optionally the
        `download_id` of its log. `events` must contain only these matches. A match without events gets empty datasets.
        """

    @abstractmethod
    def read(
        self,
        dataset: str,
        ingest_date: Partitions = None,
        matches: DataFrame | None = None,
    ) -> DataFrame:
        """Read a dataset with its `match_id` and `ingest_date` columns, optionally filtered by date or match."""

    def ledger(self, ingest_date: Partitions = None) -> DataFrame:
        """Return the ledger entries for this lake's datasets, including `row_count`. Empty before the first write."""
        if not self.tables.exists(LEDGER):
            return empty_table(self.spark, self.ledger_schema)
        return self.tables.read(LEDGER, ingest_date).filter(
            F.col("dataset").isin(list(self.datasets))
        )

    def under_first_dates(self, matches: DataFrame) -> DataFrame:
        """Replace each match's `ingest_date` with its earliest date in the ledger, if it has one.

        Daily samples overlap, so storing a match under every date it appears on would produce duplicates downstream.
        """
        if not self.tables.exists(LEDGER):
            return matches
        first_dates = (
            self.ledger()
            .groupBy("match_id")
            .agg(F.min("ingest_date").alias("_filed_on"))
        )
        joined_df = matches.join(first_dates, "match_id", "left")
        return joined_df.withColumn(
            "ingest_date", F.coalesce("_filed_on", "ingest_date")
        ).drop("_filed_on")

    def finished_matches(self, ingest_date: Partitions = None) -> DataFrame:
        """Return the `match_id` and `ingest_date` pairs that have a ledger entry for every dataset."""
        dataset_counts = self.ledger(ingest_date).groupBy(*MATCH_KEYS).count()
        return dataset_counts.filter(F.col("count") == len(self.datasets)).drop("count")


def build_ledger_upsert(entries: DataFrame) -> Change:
    """Build an upsert of ledger entries, scoped to their ingest date partitions."""
    return Change.upsert(entries, *LEDGER_KEYS).within(F.col("ingest_date"))


def select_match_fields(matches: DataFrame) -> DataFrame:
    """Select the columns that `SilverLake.write` needs, defaulting `download_id` to null if it is missing."""
    download_id = (
        F.col("download_id")
        if "download_id" in matches.columns
        else F.lit(None).cast(LONG)
    )
    return matches.select(*MATCH_KEYS, download_id.alias("download_id"), "event_count")


class PackedLake(SilverLake):
    """Stores each dataset as one table of large files. The datasets and the ledger share one atomic commit."""

    def __init__(
        self, spark: SparkSession, root: str, datasets: Mapping[str, Dataset] = STANDARD
    ):
        super().__init__(spark, f"{root}/silver/packed", datasets)

    def write(self, events: DataFrame, matches: DataFrame) -> DataFrame:
        """Write each dataset from a filtered scan; small datasets share one. Single-date writes shuffle no events."""
        matches, metrics = materialize_and_measure(
            select_match_fields(matches), dates=F.collect_set("ingest_date")
        )
        keys = matches.select(*MATCH_KEYS)
        has_one_date = len(metrics["dates"]) == 1
        partition = metrics["dates"][0] if has_one_date else F.col("ingest_date")

        def with_ingest_date(rows: DataFrame) -> DataFrame:
            if has_one_date:
                return rows.withColumn("ingest_date", F.lit(partition))
            return salted_join(
                rows,
                keys,
                matches.select("match_id", "event_count"),
                spread_by=["event_seq"],
            )

        entries, row_counts = self._entries(events, matches.drop("event_count"))
        subsets = self._set_aside(events, _select_smallest_datasets(row_counts))
        changes = {
            name: Change.replace(
                to_silver_rows(with_ingest_date(subsets.get(name, events)), dataset),
                keys,
            ).within(partition)
            for name, dataset in self.datasets.items()
        }
        return self.tables.save(
            LEDGER, build_ledger_upsert(entries).within(partition), along_with=changes
        )

    def read(
        self,
        dataset: str,
        ingest_date: Partitions = None,
        matches: DataFrame | None = None,
    ) -> DataFrame:
        """Read a dataset, pruning partitions by ingest date."""
        if not self.tables.exists(dataset):
            key_schema = struct(match_id=TEXT, ingest_date=TEXT)
            return empty_table(
                self.spark, struct(key_schema, self.datasets[dataset].silver_schema)
            )
        rows = self.tables.read(dataset, ingest_date)
        return rows if matches is None else filter_by_matches(rows, matches)

    def _entries(
        self, events: DataFrame, matches: DataFrame
    ) -> tuple[DataFrame, dict[str, int]]:
        """Return the ledger entries for a write and the row count per dataset."""
        counts = count_dataset_rows(events, matches, self.datasets)
        totals = F.array(
            *(
                sum_or_zero("row_count", where=F.col("dataset") == name)
                for name in self.datasets
            )
        )
        entries, metrics = materialize_and_measure(counts, sizes=totals)
        return entries, dict(zip(self.datasets, metrics["sizes"]))

    def _set_aside(self, events: DataFrame, names: list[str]) -> dict[str, DataFrame]:
        """Materialize the events of each named dataset in a single pass. Skipped for fewer than two datasets."""
        if len(names) < 2:
            return {}
        tags = [self.datasets[name].tag for name in names]
        fields = {
            column.source.partition(".")[0]
            for name in names
            for column in self.datasets[name].columns
        }
        filtered_df = filter_by_type(events, *tags).select(
            *sorted({"match_id", "event_seq", "_T", *fields})
        )
        # Partition by tag index, as not every tag is a valid directory name. One open writer per type avoids a sort.
        with session_options(
            events.sparkSession,
            {"spark.sql.maxConcurrentOutputFileWriters": str(len(tags) + 1)},
        ):
            subset_df = materialize(
                filtered_df.withColumn(
                    "_type", F.array_position(F.lit(tags), F.col("_T"))
                ),
                "_type",
            )
        return {
            name: subset_df.filter(F.col("_type") == tags.index(tag) + 1)
            for name, tag in zip(names, tags)
        }


def _select_smallest_datasets(row_counts: Mapping[str, int]) -> list[str]:
    """Return the smallest datasets whose cumulative row count is at most `_MAX_COPIED_FRACTION` of the total."""
    names = sorted(row_counts, key=row_counts.get)
    limit = _MAX_COPIED_FRACTION * sum(row_counts.values())
    return [
        name
        for name, cumulative in zip(names, accumulate(map(row_counts.get, names)))
        if cumulative <= limit
    ]
