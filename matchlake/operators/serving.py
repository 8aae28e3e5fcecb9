"""Transform events into a dataset's silver rows, then into its typed serving rows. Neither step shuffles."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.datasets import TRANSFORMS, Dataset
from matchlake.functions.times import ingest_date_of, iso_time_sql, time_literal

MATCH_KEYS = ("match_id", "ingest_date")


def stamp_ingest_date(df: DataFrame, run_time: datetime) -> DataFrame:
    """Set `ingest_date` to the run date."""
    return df.withColumn("ingest_date", F.lit(ingest_date_of(run_time)))


def with_ingest_date(df: DataFrame, run_time: datetime) -> DataFrame:
    """Fill null or empty `ingest_date` values with the run date."""
    existing_date = F.nullif(F.col("ingest_date"), F.lit(""))
    return df.withColumn(
        "ingest_date", F.coalesce(existing_date, F.lit(ingest_date_of(run_time)))
    )


def cross_join_datasets(df: DataFrame, dataset_names: Iterable[str]) -> DataFrame:
    """Repeat each row once per dataset name, so that reports can include zero counts."""
    return df.withColumn("dataset", F.explode(F.lit(list(dataset_names))))


def to_silver_rows(
    events: DataFrame, dataset: Dataset, keys: Sequence[str] = MATCH_KEYS
) -> DataFrame:
    """Flatten the dataset's events without converting values: zones remain arrays and timestamps remain strings."""
    select_exprs = (f"{column.source} AS `{column.name}`" for column in dataset.columns)
    return events.filter(F.col("_T") == dataset.tag).selectExpr(*keys, *select_exprs)


def count_dataset_rows(
    events: DataFrame,
    matches: DataFrame,
    datasets: Mapping[str, Dataset],
    how: str = "left",
) -> DataFrame:
    """Compute `row_count` per match and `dataset`, including zero counts, in a single pass over the events.

    With `how='full'`, matches that appear only in `events` are also counted.
    """
    count_exprs = [
        F.count_if(F.col("_T") == dataset.tag).alias(name)
        for name, dataset in datasets.items()
    ]
    return (
        matches.join(events.groupBy("match_id").agg(*count_exprs), "match_id", how)
        .unpivot(matches.columns, list(datasets), "dataset", "row_count")
        .fillna({"row_count": 0})
    )


def apply_transforms(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Apply the dataset's named transforms in order."""
    for transform in dataset.transforms:
        df = TRANSFORMS[transform.name](df, transform.columns)
    return df


def conform_columns(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Select exactly the columns in `target_types`, in order, and cast each to its target type.

    NaN values and unparseable timestamps become null. A missing column or a value that cannot be cast raises an
    error, whether or not the session is in ANSI mode.
    """
    source_types = dict(df.dtypes)
    if missing := [name for name in target_types if name not in source_types]:
        raise ValueError(f"The rows lack the columns {', '.join(missing)}")
    return df.selectExpr(
        *(
            f"{_build_cast_sql(name, source_types[name], target_types[name])} AS `{name}`"
            for name in target_types
        )
    )


def to_serving_rows(
    silver: DataFrame, dataset: Dataset, run_time: datetime
) -> DataFrame:
    """Transform silver rows and conform them to the serving table's schema.

    `ingested_at` is the event time if the dataset defines that column, and the load time otherwise.
    """
    target_types = dict.fromkeys(MATCH_KEYS, "string") | {
        column.name: column.type for column in dataset.columns
    }
    serving_df = conform_columns(apply_transforms(silver, dataset), target_types)
    return (
        serving_df
        if "ingested_at" in target_types
        else serving_df.withColumn("ingested_at", time_literal(run_time))
    )


def serve_events(events: DataFrame, dataset: Dataset, run_time: datetime) -> DataFrame:
    """Build a dataset's serving rows directly from events, without persisting the silver layer."""
    return to_serving_rows(
        to_silver_rows(stamp_ingest_date(events, run_time), dataset), dataset, run_time
    )


def _build_cast_sql(col_name: str, source_type: str, target_type: str) -> str:
    """Build a SQL expression that casts a column from `source_type` to `target_type`."""
    if (source_type, target_type) == ("string", "timestamp"):
        return iso_time_sql(f"`{col_name}`")
    value_sql = (
        f"nanvl(`{col_name}`, NULL)"
        if source_type in ("float", "double")
        else f"`{col_name}`"
    )
    if source_type == target_type:
        return value_sql
    error_sql = f"raise_error('Value ' || string({value_sql}) || ' does not fit {col_name} {target_type}')"
    return f"coalesce(try_cast({value_sql} AS {target_type}), IF({value_sql} IS NULL, NULL, {error_sql}))"
