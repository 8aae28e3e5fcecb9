"""Intermediate tables. They live in the folder that `spark.checkpoint.dir` names, so they outlive any executor."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="matchlake-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    parent = _scope_folder.get() or f"{shared_folder(spark)}/matchlake"
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Create a parent folder for the `with` block's work folders and delete it on exit.

    Write or collect results inside the block, since DataFrames may lazily read from those folders. Work folders
    created outside a scope are retained, like Spark's own checkpoints.
    """
    run_folder = work_folder(spark, "run")
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(run_folder)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)
    token = _scope_folder.set(run_folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Truncate lineage by writing `rows` to the shared folder, optionally partitioned, and reading them back.

    Unlike a checkpoint, this computes the data once and gives the planner accurate size statistics and column pruning.
    """
    path = work_folder(rows.sparkSession, "rows")
    rows.write.parquet(path, partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_and_measure(
    rows: DataFrame, *partition_by: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and compute the given table-level aggregate metrics in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return materialize(observed, *partition_by), observation.get
