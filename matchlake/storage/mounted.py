"""Read and write many small objects on a mounted file system directly from executor tasks.

Spark's file sources list and commit every file on the driver, and Hadoop spawns a process for each file it creates on
such a file system. Here object paths are a column, so they are shuffled like any other data and never collected.
"""

import math
from collections.abc import Callable, Iterator
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchlake.errors import MissingSourceError
from matchlake.scratch import materialize_and_measure
from matchlake.session import repartition_across_cluster, task_count
from matchlake.sources.schemas import LONG, TEXT, struct
from matchlake.storage.folders import Folder, replacing

# The column holding each row's object path, relative to the folder.
PATH = "_object"

_BATCH_BYTES = 8 << 20

# Below this row count, dictionary encoding is not worth its per-column setup time.
_MIN_DICTIONARY_ROWS = 500

# Writing this many objects or rows takes several times as long as starting a Python task.
_OBJECTS_PER_TASK = 500
_ROWS_PER_TASK = 100_000


def write_task_count(spark: SparkSession, objects: int, rows: int) -> int:
    """Return a task count sized to the write and capped by the cluster. Small micro-batches need only a few tasks."""
    required_tasks = math.ceil(objects / _OBJECTS_PER_TASK + rows / _ROWS_PER_TASK)
    return max(1, min(required_tasks, task_count(spark)))


def write_tables(
    folder: Folder, rows: DataFrame, targets: DataFrame, key: str, num_tasks: int
) -> None:
    """Write the rows matching each target's `key` to a Parquet file at its `PATH`, omitting the key column.

    Every row must have a target, and targets without rows get an empty file. Each target sorts ahead of its rows as a
    header, so a task can stream them batch by batch.
    """
    mount = folder.mount
    schema = to_arrow_schema(rows.drop(key).schema.toNullable())

    def split_by_path(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.RecordBatch]]:
        path = None
        for batch in batches:
            data = pa.record_batch(batch.select(schema.names).columns, schema)
            header_indices = pc.indices_nonzero(batch[PATH].is_valid()).to_pylist()
            paths = [path, *batch[PATH].drop_null().to_pylist()]
            for path, (header_index, stop) in zip(
                paths, pairwise([-1, *header_indices, len(batch)])
            ):
                if stop:
                    yield path, data.slice(header_index + 1, stop - header_index - 1)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, group in groupby(split_by_path(batches), itemgetter(0)):
            _write_table(
                f"{mount}/{path}", schema, filter(len, map(itemgetter(1), group))
            )
        yield from ()

    combined_df = rows.unionByName(targets.select(key, PATH), allowMissingColumns=True)
    sorted_df = (
        combined_df.repartition(num_tasks, key)
        .sortWithinPartitions(key, F.desc_nulls_last(PATH))
        .drop(key)
    )
    sorted_df.mapInArrow(write_partition, f"{PATH} string").write.save(
        format="noop", mode="append"
    )


def with_file_metric(
    folder: Folder, rows: DataFrame, name: str, metric_fn: Callable[[str], int]
) -> DataFrame:
    """Add column `name` by applying `metric_fn` to the file at each row's `PATH`. Missing files yield null."""
    mount = folder.mount

    def compute_metric(path: str) -> int | None:
        try:
            return metric_fn(f"{mount}/{path}")
        except (FileNotFoundError, NotADirectoryError):
            return None

    def append_metric(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                name, pa.array(map(compute_metric, batch[PATH].to_pylist()), pa.int64())
            )

    return repartition_across_cluster(rows, PATH).mapInArrow(
        append_metric, struct(rows.schema, **{name: LONG})
    )


def with_required_file_metric(
    folder: Folder, rows: DataFrame, name: str, metric_fn: Callable[[str], int]
) -> DataFrame:
    """Materialize the result of `with_file_metric`, raising `MissingSourceError` if a file is missing."""
    missing_path = F.min(F.when(F.isnull(name), F.col(PATH)))
    result_df, metrics = materialize_and_measure(
        with_file_metric(folder, rows, name, metric_fn), missing=missing_path
    )
    if metrics["missing"]:
        raise MissingSourceError(f"No file at {folder.uri}/{metrics['missing']}")
    return result_df


def row_count(file: str) -> int:
    """Return the row count from a Parquet file's footer."""
    with pa.OSFile(file) as source:
        reader = pq.ParquetReader()
        reader.open(source)
        return reader.metadata.num_rows


def read_texts(folder: Folder, rows: DataFrame) -> DataFrame:
    """Replace `PATH` with a `body` column holding the object's text. Files are read in batches to limit memory use."""
    mount = folder.mount

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bodies in _load_in_batches(
            batches, lambda path: pa.py_buffer(Path(mount, path).read_bytes()), len
        ):
            yield batch.append_column(
                "body", pa.array(map(memoryview, bodies), pa.binary()).view(pa.string())
            )

    return repartition_across_cluster(rows, PATH).mapInArrow(
        read_partition, struct(rows.drop(PATH).schema, body=TEXT)
    )


def read_tables(folder: Folder, rows: DataFrame, schema: StructType) -> DataFrame:
    """Read the small Parquet object at each `PATH`, prepending the input row's other columns to its records."""
    mount = folder.mount
    target_schema = to_arrow_schema(schema)

    def load_table(path: str) -> pa.Table:
        table = pq.ParquetFile(pa.BufferReader(Path(mount, path).read_bytes())).read(
            use_threads=False
        )
        return (
            table
            if table.schema == target_schema
            else _conform_to_schema(table, target_schema)
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tables in _load_in_batches(
            batches, load_table, pa.Table.get_total_buffer_size
        ):
            keys = batch.take(np.repeat(np.arange(len(tables)), list(map(len, tables))))
            columns = keys.columns + pa.concat_tables(tables).combine_chunks().columns
            yield from pa.table(
                columns, keys.schema.names + target_schema.names
            ).to_batches()

    return repartition_across_cluster(rows, PATH).mapInArrow(
        read_partition, struct(rows.drop(PATH).schema.toNullable(), schema)
    )


def _write_table(
    path: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> None:
    """Write a Parquet file, choosing the encoding from the first two batches because the first may be partial."""
    first_batches = list(islice(batches, 2))
    is_large = sum(map(len, first_batches)) >= _MIN_DICTIONARY_ROWS
    with replacing(path) as file, pq.ParquetWriter(
        file, schema, use_dictionary=is_large, store_schema=False
    ) as writer:
        for batch in chain(first_batches, batches):
            writer.write_batch(batch)


def _conform_to_schema(stored: pa.Table, target_schema: pa.Schema) -> pa.Table:
    """Cast to `target_schema`. As in Spark's reader, names are case-insensitive and missing columns are null."""
    by_name = dict(zip(map(str.lower, stored.column_names), stored.columns))
    columns = [
        by_name.get(field.name.lower(), pa.nulls(len(stored))).cast(field.type)
        for field in target_schema
    ]
    return pa.table(columns, schema=target_schema)


def _load_in_batches(
    batches: Iterator[pa.RecordBatch], load_fn: Callable, size_fn: Callable
) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Yield (rows without `PATH`, loaded file contents) in chunks of about `_BATCH_BYTES`, as measured by `size_fn`."""
    for batch in batches:
        contents, buffered_bytes = [], 0
        for stop, path in enumerate(batch[PATH].to_pylist(), 1):
            contents.append(load_fn(path))
            buffered_bytes += size_fn(contents[-1])
            if buffered_bytes >= _BATCH_BYTES or stop == len(batch):
                yield batch.drop_columns(PATH).slice(
                    stop - len(contents), len(contents)
                ), contents
                contents, buffered_bytes = [], 0
