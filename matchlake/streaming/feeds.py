"""Helpers for reading file streams and running streaming jobs."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from matchlake.session import session_options
from matchlake.storage.folders import Folder

_STATE_OPTIONS = {
    # State is unbounded without watermarks, so keep it on disk and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # With version 3, a stream-stream join needs one state store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# On a mounted disk, the default checkpoint file manager spawns several processes per file rename.
_MOUNTED_DISK_OPTIONS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}

_REPLAYED_FILES_PER_BATCH = 4


def read_feed(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def replay_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    staging_path: str,
    num_batches: int = 3,
) -> DataFrame:
    """Replay a Parquet table as a stream of micro-batches, for backfills.

    Batches consist of whole files, so a table with too few files is first split into smaller ones in `staging_path`.
    """
    read = spark.read.schema(schema).parquet
    if len(read(path).inputFiles()) < num_batches:
        rows_per_file = math.ceil(
            read(path).count() / (num_batches * _REPLAYED_FILES_PER_BATCH)
        )
        read(path).write.option("maxRecordsPerFile", rows_per_file).parquet(
            staging_path
        )
        path = staging_path
    return read_feed(
        spark, path, schema, math.ceil(len(read(path).inputFiles()) / num_batches)
    )


def start(
    spark: SparkSession,
    job: DataStreamWriter,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a job from its checkpoint. Without a trigger interval, it stops after processing all available data."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    is_local_fs = Folder(spark, checkpoint).uri.startswith("file:")
    with session_options(
        spark, _STATE_OPTIONS | _MOUNTED_DISK_OPTIONS if is_local_fs else _STATE_OPTIONS
    ):
        return job.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def run_available_now(
    spark: SparkSession, job: DataStreamWriter, checkpoint: str
) -> None:
    """Process all data that has arrived since the job last ran."""
    start(spark, job, checkpoint).awaitTermination()
