"""Find duplicate fingerprints in a corpus with a single shuffle and no hot keys."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.arrays import coalesce_batches, slices


def mark_repeats(
    texts: DataFrame,
    fingerprint_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    order: Sequence[str] = (),
    batch_size: int = 500_000,
) -> DataFrame:
    """Apply `fingerprint_fn` to slices of `texts` and return the output rows whose `fingerprint` occurs more than once.

    Each partition is sorted by its non-text columns, so task retries are deterministic, and duplicates are flagged
    map-side within each batch of `batch_size` rows. Only a batch's first row for a fingerprint goes to that fingerprint's
    reducer. The others are salted by `lane`, so even a fingerprint that makes up a third of the corpus causes no skew.

    `order` lists columns by which each partition's rows are sorted in ascending order. If given, the result also flags
    whether a row is `later` than the first with its fingerprint; rows tied with the first are not. `fingerprint_fn` may
    also emit a `repeated` column, not listed in `schema`; rows where it is true are always kept.
    """

    def flag_local_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(map(fingerprint_fn, slices(batches)), batch_size):
            _, first_indices, group_ids, counts = np.unique_all(
                batch["fingerprint"].to_numpy()
            )
            row_indices = np.arange(len(batch), dtype=np.int32)
            first_in_group = first_indices[group_ids]
            is_later = np.zeros(len(batch), bool)
            for values in (batch[name].to_numpy() for name in order):
                is_later |= values != values[first_in_group]
            flags = {
                "lane": np.where(row_indices == first_in_group, 0, row_indices),
                "repeated": counts[group_ids] > 1,
                "later": is_later,
            }
            if "repeated" in batch.column_names:
                flags["repeated"] |= np.asarray(batch["repeated"])
                batch = batch.drop_columns("repeated")
            yield pa.record_batch(
                [*batch.columns, *flags.values()], [*batch.column_names, *flags]
            )

    sorted_texts = texts.sortWithinPartitions(
        *(name for name in texts.columns if name != "text")
    )
    fingerprints = sorted_texts.mapInArrow(
        flag_local_duplicates, f"{schema}, lane int, repeated boolean, later boolean"
    )
    window = Window.partitionBy("fingerprint", "lane")
    if not order:
        is_repeated = F.col("repeated") | (F.count("*").over(window) > 1)
        return (
            fingerprints.withColumn("repeated", is_repeated)
            .filter("repeated")
            .drop("lane", "repeated", "later")
        )
    window = window.orderBy(*order)
    n_occurrences = F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_later = F.when(F.col("lane") == 0, F.rank().over(window) > 1).otherwise(
        F.col("later")
    )
    flagged = fingerprints.withColumns(
        {"repeated": F.col("repeated") | (n_occurrences > 1), "later": is_later}
    )
    return flagged.filter("repeated").drop("lane", "repeated")
