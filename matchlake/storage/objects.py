"""Read and write objects at exact paths.

The lake guarantees one object at a known path per match, even when it is empty. Spark's writers generate their own file
names and skip empty partitions. So Spark writes one staged file per object, and a lightweight publish step renames the
staged files and creates the empty objects. Each object is replaced atomically, so retries are idempotent.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F

from matchlake.functions.paths import DIGEST_MARKER, path_segment
from matchlake.scratch import materialize_and_measure
from matchlake.storage.folders import Folder, write_file_atomically

T = TypeVar("T")

# On a mounted file system, Hadoop would write a checksum file next to each staged file, which a rename leaves behind.
_STAGING_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "maxRecordsPerFile": "0",
}
_PARALLEL_CALLS = 16


def staging_writer(rows: DataFrame, key: str) -> DataFrameWriter:
    """Return a writer that stages one file per `key` value, omitting that column. Rows must be partitioned by `key`."""
    return (
        rows.withColumn("_draft", F.sha2(key, 256))
        .drop(key)
        .write.options(**_STAGING_OPTIONS)
        .partitionBy("_draft")
    )


def list_staged_files(folder: Folder, staging_dir: str) -> dict[str, str]:
    """Return the files that a `staging_writer` wrote to `staging_dir`, keyed by `staging_key`."""
    return {
        path.split("/")[-2].removeprefix("_draft="): path
        for path in folder.glob(f"{staging_dir}/_draft=*/part-*")
    }


def staging_key(value: str) -> str:
    """Return the hash that identifies a value's staged file in `list_staged_files`."""
    return hashlib.sha256(value.encode()).hexdigest()


def publish_objects(folder: Folder, objects: Iterable[tuple[str, str | bytes]]) -> None:
    """Publish each (path, source) pair, where the source is either a staged file's path or raw bytes."""

    def publish(path: str, source: str | bytes) -> None:
        return (
            folder.publish(source, path)
            if isinstance(source, str)
            else folder.put(path, source)
        )

    for_each(folder, lambda pair: publish(*pair), objects)


def for_each(folder: Folder, operation: Callable[..., T], items: Iterable) -> list[T]:
    """Apply a small file system operation to each item, concurrently if the file system is remote."""
    with ThreadPoolExecutor(1 if folder.mount else _PARALLEL_CALLS) as pool:
        return list(pool.map(operation, items))


def write_text_objects(rows: DataFrame, folder: Folder) -> DataFrame:
    """Write each non-null `body` to its `path` and return the remaining columns.

    Each output row confirms its write. On a mounted file system, writes run lazily when the result is evaluated.
    """
    if not (mount := folder.mount):
        return _write_through_drafts(rows, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, body in zip(batch["path"].to_pylist(), batch["body"]):
                if body.is_valid:
                    write_file_atomically(Path(mount, path), body.as_buffer())
            yield batch.drop_columns(["path", "body"])

    return rows.mapInArrow(write_partition, rows.drop("path", "body").schema)


def read_objects(
    folder: Folder,
    reader: DataFrameReader,
    paths: list[str],
    keys: dict[str, Column],
    known_keys: DataFrame,
) -> DataFrame:
    """Read the objects at `paths` and add the `keys` columns derived from each row's file path.

    Keys that are hashed in the path are looked up in `known_keys`. Only rows from those objects are joined.
    """

    def scan(with_digests: bool) -> DataFrame:
        selected_paths = [
            path for path in paths if (f"/{DIGEST_MARKER}" in path) == with_digests
        ]
        return folder.load(reader, selected_paths).select(
            *(expr.alias(key) for key, expr in keys.items()), "*"
        )

    unhashed_df = scan(with_digests=False)
    if not any(f"/{DIGEST_MARKER}" in path for path in paths):
        return unhashed_df
    lookup_df = known_keys.select(
        *(path_segment(key).alias(key) for key in keys), F.struct(*keys).alias("_keys")
    ).distinct()
    resolved_df = scan(with_digests=True).join(lookup_df, list(keys)).drop(*keys)
    return unhashed_df.unionByName(resolved_df.select("_keys.*", "*").drop("_keys"))


def ancestor_folder_name(level: int = 1) -> Column:
    """Return the name of the directory `level` levels above each row's source file."""
    return F.substring_index(
        F.substring_index("_metadata.file_path", "/", -level - 1), "/", 1
    )


def _write_through_drafts(rows: DataFrame, folder: Folder) -> DataFrame:
    """Stage and publish text objects. Spark always appends `lineSep`, so use each body's last character for it."""
    last_char = F.expr("right(body, 1)")
    rows, metrics = materialize_and_measure(
        rows, endings=F.collect_set(F.nullif(last_char, F.lit("")))
    )
    with folder.drafts() as staging_dir:
        for i, separator in enumerate(metrics["endings"]):
            texts = rows.filter(last_char == separator).selectExpr(
                "path", "left(body, length(body) - 1) AS text"
            )
            staging_writer(texts, "path").text(
                f"{folder.uri}/{staging_dir}/{i}", compression="none", lineSep=separator
            )
        staged = list_staged_files(folder, f"{staging_dir}/*")
        paths = (
            rows.filter("body IS NOT NULL").select("path").toArrow()["path"].to_pylist()
        )
        publish_objects(
            folder, ((path, staged.get(staging_key(path), b"")) for path in paths)
        )
    return rows.drop("path", "body")
