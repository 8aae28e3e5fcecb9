"""Deduplication of redelivered events in a stream."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EVENT_KEYS = ["match_id", "event_seq"]


def select_deduplicated_stream(
    events: DataFrame, *columns: str, **derived_columns: Column
) -> DataFrame:
    """Select `match_id`, `event_seq` and the given columns from an event stream, then deduplicate it."""
    return deduplicate_stream(
        events.withColumns(derived_columns).selectExpr(
            *_EVENT_KEYS, *columns, *derived_columns
        )
    )


def deduplicate_stream(events: DataFrame) -> DataFrame:
    """Deduplicate a stream by event key, regardless of how late duplicates arrive."""
    return drop_local_duplicates(events).dropDuplicates(_EVENT_KEYS)


def drop_local_duplicates(events: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch, without a shuffle.

    Streaming deduplication shuffles every row first, so a heavily redelivered event would otherwise skew the task
    that holds its state. Only the key columns are sent to Python, regardless of row width.
    """

    @F.arrow_udf("boolean")
    def is_first(match_ids: pa.Array, event_seqs: pa.Array) -> pa.Array:
        indexed_keys = pa.table(
            [match_ids, event_seqs, np.arange(len(match_ids))], [*_EVENT_KEYS, "row"]
        )
        keep_mask = np.zeros(len(match_ids), bool)
        keep_mask[
            indexed_keys.group_by(_EVENT_KEYS, use_threads=False).aggregate(
                [("row", "min")]
            )["row_min"]
        ] = True
        return pa.array(keep_mask)

    return events.filter(is_first.asNondeterministic()(*_EVENT_KEYS))
