"""The silver lake layout with one Parquet object per dataset, ingest date and match."""

import io
import json
import os
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial, reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from matchlake.datasets import STANDARD, Dataset
from matchlake.functions import paths
from matchlake.operators.events import filter_by_type
from matchlake.operators.joins import salted_join
from matchlake.operators.serving import (
    MATCH_KEYS,
    count_dataset_rows,
    cross_join_datasets,
    to_silver_rows,
)
from matchlake.scratch import materialize, materialize_and_measure
from matchlake.session import empty_table, run_concurrently, repartition_across_cluster
from matchlake.sources.schemas import LONG, TEXT, struct
from matchlake.storage import mounted, objects
from matchlake.storage.folders import Folder
from matchlake.storage.silver import (
    LEDGER,
    LEDGER_KEYS,
    SilverLake,
    build_ledger_upsert,
    select_match_fields,
)
from matchlake.storage.warehouse import Partitions

# Up to this many objects, Spark's column pruning and row group skipping outweigh the cost of listing and opening each.
_MAX_SCANNED_OBJECTS = 1000

# Larger objects always use Spark's reader, which can split them across tasks.
_MAX_FETCHED_BYTES = 4 << 20

# A dataset with at most this fraction of a write's rows is rare: materializing its events is cheaper than a full scan.
_RARE_FRACTION = 0.05

# For writes with fewer rows, a full scan is cheaper than the extra materialization job.
_MIN_SIFTED_ROWS = 2_000_000


class MatchLake(SilverLake):
    """Stores objects at `silver/silver_match_flow/<ingest date>/matches/<match id>/<dataset>.parquet`.

    Objects contain no match or date column, and their rows are unordered. Each is written by a single task regardless
    of match size; `PackedLake` distributes large matches across tasks. A ledger entry with a compacted `copy` is read
    from that copy until its match is rewritten. An entry with `stored_types` marks an externally written object.
    """

    ledger_schema = struct(SilverLake.ledger_schema, copy=TEXT, stored_types=TEXT)

    def __init__(
        self, spark: SparkSession, root: str, datasets: Mapping[str, Dataset] = STANDARD
    ):
        super().__init__(spark, f"{root}/silver/records", datasets)
        self.folder = Folder(spark, root)

    def write(self, events: DataFrame, matches: DataFrame) -> DataFrame:
        """Overwrite only the objects of `matches`. Each is replaced atomically, even if it is now empty."""
        entries, match_count, row_counts = self._entries(
            events, select_match_fields(matches).drop("event_count")
        )
        sources = self._sources(events, row_counts)

        def write_dataset(name: str) -> None:
            if self.folder.mount:
                num_tasks = mounted.write_task_count(
                    self.spark, match_count, row_counts[name]
                )
                self._write_in_tasks(sources[name], entries, name, num_tasks)
            else:
                self._write_through_drafts(sources[name], entries, name)

        run_concurrently(
            self.spark, {name: partial(write_dataset, name) for name in self.datasets}
        )
        return self.record(entries)

    def read(
        self,
        dataset: str,
        ingest_date: Partitions = None,
        matches: DataFrame | None = None,
    ) -> DataFrame:
        """Read a dataset, resolving object paths from the ledger to avoid directory listing."""
        entries = self.ledger(ingest_date).where(F.col("dataset") == dataset)
        if matches is not None:
            entries = entries.join(matches, "match_id", "left_semi")
        uncompacted = entries.where("copy IS NULL")
        read_directly = self.folder.mount and uncompacted.count() > _MAX_SCANNED_OBJECTS
        rows = (
            self.read_objects(dataset, uncompacted)
            if read_directly
            else self._scan_objects(dataset, uncompacted)
        )
        if not self.folder.exists(_compacted_path(dataset)):
            return rows
        # Safe to collect: one small row per compaction and date.
        copies = (
            entries.where("copy IS NOT NULL")
            .select("copy", paths.partition("ingest_date"))
            .distinct()
            .collect()
        )
        if not copies:
            return rows
        reader = self.spark.read.schema(struct(rows.schema, copy=TEXT, date=TEXT))
        reader = reader.option(
            "basePath", f"{self.folder.uri}/{_compacted_path(dataset)}"
        )
        compacted_df = reader.parquet(
            *(f"{self.copy_folder(dataset, copy)}/date={date}" for copy, date in copies)
        )
        copy_entries = entries.where("copy IS NOT NULL").select(
            *MATCH_KEYS, "copy", "row_count"
        )
        current_df = salted_join(
            compacted_df,
            copy_entries,
            copy_entries,
            spread_by=rows.columns,
            how="left_semi",
        )
        return rows.unionByName(current_df.drop("copy", "date"))

    def read_match(self, dataset: str, ingest_date: str, match_id: str) -> DataFrame:
        """Read only the given match's object. A missing object raises an error; an empty one is valid."""
        path = paths.silver_path_of(ingest_date, match_id, dataset)
        match_df = self.folder.load(self.spark.read.format("parquet"), [path])
        keys = {"match_id": F.lit(match_id), "ingest_date": F.lit(ingest_date)}
        return self._as_declared(match_df.withColumns(keys), dataset)

    def read_objects(self, dataset: str, entries: DataFrame) -> DataFrame:
        """Read a dataset's objects for the matches and dates in `entries`. A missing object raises an error."""
        if not self.folder.mount:
            return self._scan_objects(dataset, entries)
        dataset_entries = entries.withColumn("dataset", F.lit(dataset))
        paths_df = dataset_entries.select(
            *MATCH_KEYS, _stored_types(entries), _object_path()
        )
        files = mounted.with_required_file_metric(
            self.folder, paths_df, "size", os.path.getsize
        )
        use_arrow = F.isnull("stored_types") & (F.col("size") <= _MAX_FETCHED_BYTES)
        arrow_files = files.where(use_arrow).select(*MATCH_KEYS, mounted.PATH)
        spark_files = files.where(~use_arrow)
        rows = mounted.read_tables(
            self.folder, arrow_files, self.datasets[dataset].silver_schema
        )
        return (
            rows
            if spark_files.isEmpty()
            else rows.unionByName(self._scan_objects(dataset, spark_files))
        )

    def locate(self, matches: DataFrame) -> DataFrame:
        """Return the `match_id` and `ingest_date` pairs that have every dataset in storage, ignoring the ledger."""
        if self.folder.mount:
            paths_df = cross_join_datasets(
                matches.select(*MATCH_KEYS), self.datasets
            ).select(*MATCH_KEYS, _object_path())
            missing_df = mounted.with_file_metric(
                self.folder, paths_df, "size", os.path.getsize
            ).where("size IS NULL")
            return materialize(
                matches.select(*MATCH_KEYS)
                .dropna()
                .join(missing_df, list(MATCH_KEYS), "left_anti")
            )

        def has_all_datasets(match: dict) -> bool:
            return all(
                self.folder.exists(paths.silver_path_of(**match, dataset=name))
                for name in self.datasets
            )

        candidates = matches.select(*MATCH_KEYS).toArrow()
        complete_mask = objects.for_each(
            self.folder, has_all_datasets, candidates.to_pylist()
        )
        if not any(complete_mask):
            return matches.select(*MATCH_KEYS).limit(0)
        return self.spark.createDataFrame(candidates.filter(complete_mask))

    def recount(self) -> DataFrame:
        """Return the ledger entries with `row_count` recomputed from the Parquet footers."""
        entries = self.ledger()
        if self.folder.mount:
            paths_df = entries.select(*LEDGER_KEYS, "download_id", _object_path())
            return mounted.with_required_file_metric(
                self.folder, paths_df, "row_count", mounted.row_count
            ).drop(mounted.PATH)

        def scan_keys(name: str) -> DataFrame:
            rows = self.read_objects(name, entries.where(F.col("dataset") == name))
            return rows.select(*MATCH_KEYS, F.lit(name).alias("dataset"))

        with self.folder.listing_options():
            scans = run_concurrently(
                self.spark, {name: partial(scan_keys, name) for name in self.datasets}
            )
        counts = (
            reduce(DataFrame.union, scans.values())
            .groupBy(*LEDGER_KEYS)
            .agg(F.count("*").alias("row_count"))
        )
        entries_with_counts = entries.select(*LEDGER_KEYS, "download_id").join(
            counts, list(LEDGER_KEYS), "left"
        )
        return entries_with_counts.fillna({"row_count": 0})

    def list_objects(self, ingest_date: str | None = None) -> DataFrame:
        """List all objects, including externally written ones, with their `silver_path`, path keys and `row_count`.

        Keys that are hashed in the path are resolved from the ledger if it has an entry for the object.
        """
        object_paths = self._search(ingest_date)
        listing_df = self.folder.load(
            self.spark.read.format("binaryFile"), object_paths
        )
        listing_df = listing_df.withColumns(paths.parse_silver_path("path"))
        files = (
            self.folder.load(self._reader(StructType()), object_paths)
            .groupBy("_metadata.file_path")
            .count()
        )
        counts = files.select(
            paths.parse_silver_path("file_path")["silver_path"].alias("silver_path"),
            "count",
        )
        entries = self.ledger(ingest_date).select(
            paths.silver_path().alias("silver_path"), F.struct("*").alias("entry")
        )
        key_exprs = (f"coalesce(entry.{key}, {key}) AS {key}" for key in MATCH_KEYS)
        joined_df = listing_df.join(counts, "silver_path", "left").join(
            entries, "silver_path", "left"
        )
        return joined_df.selectExpr(
            "silver_path", *key_exprs, "dataset", "coalesce(count, 0) AS row_count"
        )

    def adopt_objects(self, ingest_date: str | None = None) -> DataFrame:
        """Register externally written objects that follow this layout in the ledger, and return the new entries.

        External tools often infer a schema per file, so each entry records its object's schema.
        """

        def extract_metadata(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                files = [
                    pq.ParquetFile(pa.BufferReader(content.as_buffer()))
                    for content in batch["content"]
                ]
                typed_fields = (
                    [field for field in file.schema_arrow if field.type != pa.null()]
                    for file in files
                )
                json_schemas = [
                    from_arrow_schema(pa.schema(fields)).json()
                    for fields in typed_fields
                ]
                metadata = batch.drop_columns("content").append_column(
                    "stored_types", pa.array(json_schemas)
                )
                yield metadata.append_column(
                    "row_count", pa.array([file.metadata.num_rows for file in files])
                )

        registered_paths = {
            path
            for (path,) in self.ledger(ingest_date)
            .select(paths.silver_path())
            .collect()
        }
        new_paths = [
            path for path in self._search(ingest_date) if path not in registered_paths
        ]
        files = self.folder.load(
            self.spark.read.format("binaryFile"), new_paths
        ).withColumns(paths.parse_silver_path("path"))
        has_invalid_key = ~paths.is_path_safe_key("match_id") | ~paths.is_path_safe_key(
            "ingest_date"
        )
        if invalid_file := files.where(has_invalid_key).select("path").first():
            raise ValueError(
                f"The folders of {invalid_file.path} do not name a match and a date in this lake's way"
            )
        schema = struct(
            files.select(*LEDGER_KEYS).schema.toNullable(),
            stored_types=TEXT,
            row_count=LONG,
        )
        return self.record(
            files.select(*LEDGER_KEYS, "content").mapInArrow(extract_metadata, schema)
        )

    def record(self, entries: DataFrame) -> DataFrame:
        """Atomically upsert ledger entries and return them. Missing columns are filled with nulls."""
        conformed_df = empty_table(self.spark, self.ledger_schema).unionByName(
            entries, allowMissingColumns=True
        )
        return self.tables.save(LEDGER, build_ledger_upsert(conformed_df))

    def copy_folder(self, dataset: str, copy: str) -> str:
        """Return the URI of a dataset's compacted copy, which has one `date=` partition per ingest date."""
        return f"{self.folder.uri}/{_compacted_path(dataset)}/copy={copy}"

    def _entries(
        self, events: DataFrame, matches: DataFrame
    ) -> tuple[DataFrame, int, dict[str, int]]:
        """Return the ledger entries for a write, the match count, and the row count per dataset.

        The same pass validates that every event belongs to a match in `matches`.
        """
        counts = count_dataset_rows(
            events,
            matches.withColumn("_listed", F.lit(True)),
            self.datasets,
            how="full",
        )
        orphan_id = F.min(
            F.when(F.isnull("_listed"), F.coalesce("match_id", F.lit("None")))
        )
        totals = (
            F.zeroifnull(F.sum(F.when(F.col("dataset") == name, F.col("row_count"))))
            for name in self.datasets
        )
        entries, metrics = materialize_and_measure(
            counts, stray=orphan_id, entries=F.count("*"), sizes=F.array(*totals)
        )
        if metrics["stray"] is not None:
            raise ValueError(
                f"Match {metrics['stray']} has events but is not among the matches to write"
            )
        return (
            entries.drop("_listed"),
            metrics["entries"] // len(self.datasets),
            dict(zip(self.datasets, metrics["sizes"])),
        )

    def _sources(
        self, events: DataFrame, row_counts: Mapping[str, int]
    ) -> dict[str, DataFrame]:
        """Return each dataset's source events. Rare datasets share one materialized subset to avoid full scans."""
        sources = dict.fromkeys(self.datasets, events)
        total = sum(row_counts.values())
        rare = {
            name: dataset
            for name, dataset in self.datasets.items()
            if row_counts[name] <= _RARE_FRACTION * total
        }
        if len(rare) < 2 or total < _MIN_SIFTED_ROWS:
            return sources
        fields = {
            column.source.partition(".")[0]
            for dataset in rare.values()
            for column in dataset.columns
        }
        filtered_events = filter_by_type(
            events, *{dataset.tag for dataset in rare.values()}
        )
        return sources | dict.fromkeys(
            rare,
            materialize(filtered_events.select(*sorted({"match_id", "_T", *fields}))),
        )

    def _write_in_tasks(
        self, events: DataFrame, entries: DataFrame, dataset: str, num_tasks: int
    ) -> None:
        rows = to_silver_rows(events, self.datasets[dataset], keys=["match_id"])
        targets = entries.where(F.col("dataset") == dataset).select(
            "match_id", _object_path()
        )
        mounted.write_tables(self.folder, rows, targets, "match_id", num_tasks)

    def _write_through_drafts(
        self, events: DataFrame, entries: DataFrame, dataset: str
    ) -> None:
        rows = to_silver_rows(events, self.datasets[dataset], keys=["match_id"])
        targets = (
            entries.where(F.col("dataset") == dataset)
            .select("match_id", _object_path())
            .distinct()
            .collect()
        )
        empty_parquet = _empty_parquet_bytes(self.datasets[dataset].silver_schema)
        with self.folder.drafts() as staging_dir:
            objects.staging_writer(
                repartition_across_cluster(rows, "match_id"), "match_id"
            ).parquet(f"{self.folder.uri}/{staging_dir}/{dataset}")
            staged = objects.list_staged_files(self.folder, f"{staging_dir}/{dataset}")
            outputs = (
                (path, staged.get(objects.staging_key(match_id), empty_parquet))
                for match_id, path in targets
            )
            objects.publish_objects(self.folder, outputs)

    def _scan_objects(self, dataset: str, entries: DataFrame) -> DataFrame:
        paths_by_schema = defaultdict(list, {None: []})
        paths_df = entries.withColumn("dataset", F.lit(dataset)).select(
            _stored_types(entries), paths.silver_path()
        )
        for stored_types, path in paths_df.collect():
            paths_by_schema[stored_types].append(path)
        keys = {
            "match_id": objects.ancestor_folder_name(1),
            "ingest_date": objects.ancestor_folder_name(3),
        }
        declared_schema = self.datasets[dataset].silver_schema
        scans = []
        for stored_types, object_paths in paths_by_schema.items():
            schema = (
                StructType.fromJson(json.loads(stored_types))
                if stored_types
                else declared_schema
            )
            rows = objects.read_objects(
                self.folder, self._reader(schema), object_paths, keys, entries
            )
            scans.append(self._as_declared(rows, dataset) if stored_types else rows)
        return reduce(DataFrame.unionByName, scans)

    def _search(self, ingest_date: str | None) -> list[str]:
        date = "*" if ingest_date is None else paths.path_segment_of(ingest_date)
        return self.folder.glob(
            f"{paths.SILVER_MATCH_FOLDER % (date, '*')}/{{{','.join(self.datasets)}}}.parquet"
        )

    def _reader(self, schema: StructType) -> DataFrameReader:
        return self.spark.read.format("parquet").schema(schema)

    def _as_declared(self, rows: DataFrame, dataset: str) -> DataFrame:
        """Cast rows to the dataset's declared schema, filling missing columns with nulls."""
        columns = (
            (F.col(field.name) if field.name in rows.columns else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in self.datasets[dataset].silver_schema
        )
        return rows.select(*MATCH_KEYS, *columns)


def _object_path() -> Column:
    return paths.silver_path().alias(mounted.PATH)


def _stored_types(entries: DataFrame) -> Column:
    return (
        F.col("stored_types")
        if "stored_types" in entries.columns
        else F.lit(None).cast(TEXT).alias("stored_types")
    )


def _compacted_path(dataset: str) -> str:
    return f"silver/compacted/{dataset}"


def _empty_parquet_bytes(schema: StructType) -> bytes:
    pq.write_table(
        to_arrow_schema(schema).empty_table(),
        buffer := io.BytesIO(),
        store_schema=False,
    )
    return buffer.getvalue()
