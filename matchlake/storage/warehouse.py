"""Table storage with atomic multi-table commits."""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from functools import partial
from pathlib import Path
from typing import NotRequired, Protocol, Self, TypedDict

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchlake.errors import MissingSourceError
from matchlake.functions import paths
from matchlake.scratch import work_folder
from matchlake.session import empty_table, run_concurrently
from matchlake.storage.folders import Folder

Check = Callable[[dict[str, DataFrame]], None]

# A partition name, a collection of names, or None for all partitions.
Partitions = str | Collection[str] | None

# Changing this changes the storage layout of every table partitioned by `key_bucket`.
_KEY_BUCKETS = 16


@dataclass(frozen=True, eq=False)
class Change:
    """A write to a table: the rows to insert and the existing rows they replace."""

    rows: DataFrame
    keys: tuple[str, ...] = ()
    withdrawn: DataFrame | None = None
    whole_table: bool = False
    partition: str | Column = "all"
    primary_key: tuple[str, ...] = ()

    @classmethod
    def append(cls, df: DataFrame) -> Self:
        """Append rows, leaving existing rows unchanged."""
        return cls(df)

    @classmethod
    def upsert(cls, df: DataFrame, *keys: str) -> Self:
        """Insert rows, replacing existing rows with the same keys. Key comparison is null-safe."""
        return cls(df, keys)

    @classmethod
    def replace(cls, df: DataFrame, delete_keys: DataFrame) -> Self:
        """Insert rows and delete the existing rows matching `delete_keys`, even those with no replacement."""
        return cls(df, tuple(delete_keys.columns), delete_keys)

    @classmethod
    def overwrite(cls, df: DataFrame) -> Self:
        """Overwrite the entire table."""
        return cls(df, whole_table=True)

    def within(self, partition: str | Column) -> Self:
        """Scope the change to a partition, such as an ingest date, so it adds no overhead to other partitions.

        A Column assigns partitions per row. It must be derived from the keys, non-null and low-cardinality.
        """
        return replace(self, partition=partition)

    def with_primary_key(self, *columns: str) -> Self:
        """Set the primary key constraint (unique, non-null) that a database adds when it creates the table."""
        return replace(self, primary_key=columns)


def key_bucket(key: str) -> Column:
    """Return the key's hash bucket, for partitioning tables that have no date column."""
    return F.pmod(F.xxhash64(key), F.lit(_KEY_BUCKETS)).cast("string")


def list_partitions(df: DataFrame, partition: Column) -> list[str]:
    """Return the distinct partition values in `df`, for partition pruning."""
    return [name for (name,) in df.select(partition).distinct().collect()]


class Warehouse(Protocol):
    """Interface for the stores that jobs publish tables to."""

    def exists(self, table: str) -> bool:
        """Return whether the table has ever been published."""

    def read(self, table: str, partitions: Partitions = None) -> DataFrame:
        """Read the table with best-effort partition pruning. Raises `MissingSourceError` if it does not exist."""

    def publish(self, changes: Mapping[str, Change]) -> dict[str, int]:
        """Apply the changes atomically, creating missing tables, and return the loaded row count per table."""


class _Load(TypedDict):
    """Data and tombstone paths for one change to a partition, or for `weight` changes compacted together."""

    weight: int
    path: NotRequired[str]
    keys: NotRequired[list[str]]
    keys_path: NotRequired[str]


class _TableMetadata(TypedDict):
    """A table's schema as JSON, and the loads of each of its partitions, oldest first."""

    schema: dict
    partitions: dict[str, list[_Load]]


class _StagedChange(TypedDict):
    """The per-partition loads and total row count of a staged change."""

    loads: dict[str, _Load]
    row_count: int


_EMPTY_TABLE = _TableMetadata(schema=StructType().jsonValue(), partitions={})


class ParquetWarehouse:
    """A single-writer warehouse backed by a folder of Parquet files.

    Plain Parquet has no transactions, so each load writes to new folders and is committed by adding a small metadata
    file to `_versions`. Write cost therefore depends only on the load's size, a failed load has no effect, and readers
    only see immutable files. Superseded rows are filtered out with an anti-join (merge-on-read). When a partition
    exceeds `max_loads` loads, recent loads are compacted; older loads are rewritten progressively less often.
    """

    def __init__(self, spark: SparkSession, root: str, max_loads: int = 32):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.max_loads = max_loads
        self._last_seen: tuple[int, dict[str, _TableMetadata]] = (0, {})

    def exists(self, table: str) -> bool:
        """Return whether the table has ever been published."""
        return table in self._current()[1]

    def read(self, table: str, partitions: Partitions = None) -> DataFrame:
        """Return a snapshot of the table, or of exactly the given partitions. Later loads do not affect it."""
        metadata = self._current()[1].get(table)
        if metadata is None:
            raise MissingSourceError(f"No table {table} in {self.folder.uri}")
        loads = metadata["partitions"]
        if partitions is not None:
            names = map(
                paths.partition_of,
                [partitions] if isinstance(partitions, str) else partitions,
            )
            loads = {name: loads[name] for name in names if name in loads}
        return self._merged(table, metadata["schema"], loads.values()).drop("load_part")

    def publish(
        self, changes: Mapping[str, Change], check: Check | None = None
    ) -> dict[str, int]:
        """Apply the changes atomically. `check` receives the staged rows and can raise to abort the commit.

        A change may add columns, but may only change a column's type if it overwrites the table.
        """
        return {
            table: staged["row_count"]
            for table, staged in self._commit(changes, check).items()
        }

    def save(
        self, table: str, change: Change, along_with: Mapping[str, Change] | None = None
    ) -> DataFrame:
        """Publish a change and read its rows back from storage to avoid recomputing them."""
        return self._staged_rows(
            table, change, self._commit({**(along_with or {}), table: change})[table]
        )

    def _commit(
        self, changes: Mapping[str, Change], check: Check | None = None
    ) -> dict[str, _StagedChange]:
        version, tables = self._current()
        base_tables = {
            name: (
                _EMPTY_TABLE
                if changes[name].whole_table
                else tables.get(name, _EMPTY_TABLE)
            )
            for name in changes
        }
        schemas = {
            name: _merge_schemas(base_tables[name]["schema"], changes[name].rows.schema)
            for name in changes
        }
        staging_tasks = {
            name: partial(
                self._stage, name, version + 1, changes[name], base_tables[name]
            )
            for name in changes
        }
        staged = run_concurrently(self.spark, staging_tasks)
        if check:
            check(
                {
                    name: self._staged_rows(name, changes[name], staged[name])
                    for name in changes
                }
            )
        updated_tables = dict(tables)
        for name in changes:
            partitions = base_tables[name]["partitions"]
            updated_partitions = {
                part: [*partitions.get(part, []), load]
                for part, load in staged[name]["loads"].items()
            }
            updated_tables[name] = self._compacted(
                name,
                version + 1,
                _TableMetadata(
                    schema=schemas[name], partitions=partitions | updated_partitions
                ),
            )
        self.folder.create_text(_version_path(version + 1), json.dumps(updated_tables))
        self._last_seen = version + 1, updated_tables
        return staged

    def _current(self) -> tuple[int, dict[str, _TableMetadata]]:
        version = self._latest_version()
        if version != self._last_seen[0]:
            self._last_seen = version, json.loads(
                self.folder.read_bytes(_version_path(version))
            )
        return self._last_seen

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are consecutive, and streams add one per batch."""
        version, step = self._last_seen[0], 1
        if not version and self.folder.exists("_versions"):
            version = max(
                (int(Path(name).stem) for name in self.folder.glob("_versions/*.json")),
                default=0,
            )
        while step:
            if self.folder.exists(_version_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _stage(
        self, table: str, version: int, change: Change, metadata: _TableMetadata
    ) -> _StagedChange:
        written_paths, row_count = self._write(
            table, version, change.rows, change.partition
        )
        loads = defaultdict(
            lambda: _Load(weight=1),
            {part: _Load(weight=1, path=path) for part, path in written_paths.items()},
        )
        if change.keys and metadata["partitions"]:
            if change.withdrawn is not None:
                written_paths, _ = self._write(
                    table, version, change.withdrawn, change.partition
                )
            for part in written_paths.keys() & metadata["partitions"].keys():
                loads[part].update(
                    keys=list(change.keys), keys_path=written_paths[part]
                )
        return _StagedChange(loads=dict(loads), row_count=row_count)

    def _write(
        self, table: str, version: int, df: DataFrame, partition: str | Column | None
    ) -> tuple[dict, int]:
        """Write a new folder per partition; return the paths and row count. None uses the `load_part` column."""
        path = f"{table}/load_number={version}/load_id={uuid.uuid4().hex}"
        observation = Observation()
        if isinstance(partition, str):
            parts = [paths.partition_of(partition)]
            observed_df = df.observe(observation, F.count("*").alias("rows"))
            observed_df.write.parquet(f"{self.folder.uri}/{path}/load_part={parts[0]}")
        else:
            if partition is not None:
                df = df.withColumn("load_part", partition).withColumn(
                    "load_part", paths.partition("load_part")
                )
            metrics = F.count("*").alias("rows"), F.collect_set("load_part").alias(
                "parts"
            )
            rebalanced_df = df.hint("rebalance", "load_part").observe(
                observation, *metrics
            )
            rebalanced_df.write.parquet(
                f"{self.folder.uri}/{path}", partitionBy="load_part"
            )
            parts = observation.get["parts"]
        return {part: f"{path}/load_part={part}" for part in parts}, observation.get[
            "rows"
        ]

    def _compacted(
        self, table: str, version: int, stored: _TableMetadata
    ) -> _TableMetadata:
        """Compact the recent loads of each partition that exceeds `max_loads` and return the updated metadata."""
        oversized = {
            part: loads
            for part, loads in stored["partitions"].items()
            if len(loads) > self.max_loads
        }
        if not oversized:
            return stored
        skipped = {
            part: loads[: _count_loads_to_skip(loads)]
            for part, loads in oversized.items()
        }
        to_compact = {
            part: loads[len(skipped[part]) :] for part, loads in oversized.items()
        }
        data_paths, _ = self._write(
            table,
            version,
            self._merged(table, stored["schema"], to_compact.values()),
            None,
        )
        compacted = {
            part: _Load(weight=sum(load["weight"] for load in loads))
            for part, loads in to_compact.items()
        }
        for part, path in data_paths.items():
            compacted[part]["path"] = path
        for keys, keys_paths in _group_tombstone_folders(
            load for part in oversized if skipped[part] for load in to_compact[part]
        ).items():
            tombstones = (
                self._scan(table, stored["schema"], keys_paths)
                .select(*keys, "load_part")
                .distinct()
            )
            for part, path in self._write(table, version, tombstones, None)[0].items():
                compacted[part].update(keys=list(keys), keys_path=path)
        updated_partitions = {
            part: [*skipped[part], compacted[part]] for part in oversized
        }
        return _TableMetadata(
            schema=stored["schema"],
            partitions=stored["partitions"] | updated_partitions,
        )

    def _staged_rows(
        self, table: str, change: Change, staged: _StagedChange
    ) -> DataFrame:
        partitions = [[load] for load in staged["loads"].values()]
        return self._merged(table, change.rows.schema.jsonValue(), partitions).drop(
            "load_part"
        )

    def _scan(self, table: str, schema: dict, folders: list[str]) -> DataFrame:
        """Read the given folders of a table, including the `load_number` and `load_part` partition columns."""
        read_schema = StructType.fromJson(schema).add("load_number", "long")
        read_schema = read_schema.add("load_id", "string").add("load_part", "string")
        if not folders:
            return empty_table(self.spark, read_schema).drop("load_id")
        reader = self.spark.read.schema(read_schema).option(
            "basePath", f"{self.folder.uri}/{table}"
        )
        return reader.parquet(
            *(f"{self.folder.uri}/{folder}" for folder in folders)
        ).drop("load_id")

    def _merged(
        self, table: str, schema: dict, partitions: Collection[list[_Load]]
    ) -> DataFrame:
        """Read the given partitions with `load_part`, excluding rows replaced or deleted by a later load."""

        def scan(partitions: list[list[_Load]]) -> DataFrame:
            return self._scan(
                table,
                schema,
                [
                    load["path"]
                    for loads in partitions
                    for load in loads
                    if "path" in load
                ],
            )

        partitions_to_merge = [
            loads for loads in partitions if _group_tombstone_folders(loads[1:])
        ]
        append_only_df = scan(
            [loads for loads in partitions if not _group_tombstone_folders(loads[1:])]
        )
        if not partitions_to_merge:
            return append_only_df.drop("load_number")
        df = scan(partitions_to_merge)
        for keys, keys_paths in _group_tombstone_folders(
            load for loads in partitions_to_merge for load in loads[1:]
        ).items():
            keys_match = " AND ".join(
                f"old.{key} <=> new.{key}" for key in (*keys, "load_part")
            )
            is_superseded = F.expr(
                f"{keys_match} AND old.load_number < new.load_number"
            )
            df = df.alias("old").join(
                self._scan(table, schema, keys_paths).alias("new"),
                is_superseded,
                "left_anti",
            )
        return df.union(append_only_df).drop("load_number")


def scratch_warehouse(spark: SparkSession) -> ParquetWarehouse:
    """Create an empty warehouse in the shared work folder."""
    return ParquetWarehouse(spark, work_folder(spark, "warehouse"))


def _group_tombstone_folders(
    loads: Iterable[_Load],
) -> dict[tuple[str, ...], list[str]]:
    """Group the loads' tombstone folders by key columns."""
    folders = defaultdict(list)
    for load in loads:
        if "keys" in load:
            folders[tuple(load["keys"])].append(load["keys_path"])
    return folders


def _count_loads_to_skip(loads: list[_Load]) -> int:
    """Count the oldest loads that compaction can skip because each one's weight exceeds the sum of later weights."""
    weights = [load["weight"] for load in loads]
    count = next(
        (i for i, weight in enumerate(weights) if weight <= sum(weights[i + 1 :])),
        len(loads) - 2,
    )
    # A compacted load can only hold tombstones for one set of key columns.
    return count if len(_group_tombstone_folders(loads[count:])) < 2 else 0


def _version_path(version: int) -> str:
    return f"_versions/{version:012d}.json"


def _merge_schemas(stored: dict, incoming: StructType) -> dict:
    """Append new columns to the stored schema. Raises `ValueError` on a type mismatch."""
    schema = StructType.fromJson(stored)
    for field in incoming:
        if field.name not in schema.names:
            schema.add(field)
        elif (
            stored_type := schema[field.name].dataType.simpleString()
        ) != field.dataType.simpleString():
            raise ValueError(
                f"Column {field.name} is stored as {stored_type}, not {field.dataType.simpleString()}"
            )
    return schema.jsonValue()
