"""Parse raw event logs into typed events. Each log is a JSON array in `body`; other columns are preserved."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchlake.functions.json_text import (
    explode_json_array,
    is_json_array,
    parse_json_fields,
)
from matchlake.sources.schemas import EVENT


def get_latest_logs(responses: DataFrame) -> DataFrame:
    """Return the latest successful response containing a complete log for each URL."""
    valid_responses = responses.filter("status = 200").filter(is_json_array("body"))
    latest = F.max(F.struct("download_id", "fetched_at", "body")).alias("latest")
    return (
        valid_responses.groupBy("telemetry_url")
        .agg(latest)
        .select("telemetry_url", "latest.*")
    )


def parse_log_events(logs: DataFrame, schema: StructType = EVENT) -> DataFrame:
    """Parse each JSON object in a log into a row with the fields of `schema` and its array index as `event_seq`.

    Missing values and type mismatches become null; they never cause an event to be dropped.
    """
    return parse_json_fields(
        _elements(logs).filter("is_object").drop("is_object"), "text", schema
    )


def find_log_errors(logs: DataFrame) -> DataFrame:
    """Return the malformed records that `parse_log_events` skips, with `problem` and `problem_text` columns.

    A non-object element is a 'bad_event'. A log that is not a complete JSON array is a 'bad_file' with
    `event_seq` -1; no events are recovered from it.
    """
    error_type = F.when(F.col("event_seq") < 0, "bad_file").otherwise("bad_event")
    malformed_df = _elements(logs).filter("NOT is_object").drop("is_object")
    return malformed_df.withColumn("problem", error_type).withColumnRenamed(
        "text", "problem_text"
    )


def _elements(logs: DataFrame) -> DataFrame:
    elements = explode_json_array(logs, "body")
    return elements.withColumn(
        "position", F.col("position").cast("bigint")
    ).withColumnRenamed("position", "event_seq")
