"""Join helpers for null keys, skewed keys and very large tables."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.scratch import materialize, materialize_and_measure
from matchlake.session import repartition_across_cluster, task_count

_MAX_BROADCAST_BYTES = 16 << 20

# Approximate hash table overhead per entry, excluding the key itself.
_BYTES_PER_ENTRY = 64


def join_null_safe(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` with `lookup_df` on `keys` using null-safe equality."""
    key_aliases = {key: f"_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key_counts: DataFrame,
    spread_by: Sequence[str],
    how: str = "inner",
    rows_per_piece: int = 1000,
    max_hot_keys: int = 10_000,
) -> DataFrame:
    """Join like `rows.join(lookup_df, keys, how)`, salting hot keys to distribute their rows across tasks.

    `key_counts` has one row per key: the join key columns, followed by the key's approximate row count in `rows`.
    The top `max_hot_keys` keys are broadcast and salted with a hash of `spread_by`. Any other key accounts for less
    than 1 / `max_hot_keys` of the rows and is not salted. `how` must be an inner join or any kind of left join.
    """
    *keys, _ = key_counts.columns
    hot_keys = _find_hot_keys(
        key_counts,
        rows_per_piece,
        max_hot_keys,
        max_pieces=4 * task_count(rows.sparkSession),
    )
    salted_df = rows.join(hot_keys, keys, "left").withColumn(
        "_piece", _hash_salt(spread_by)
    )
    replicated_df = lookup_df.join(hot_keys, keys, "left").withColumn(
        "_piece", _explode_salts()
    )
    return (
        salted_df.drop("_pieces")
        .join(replicated_df.drop("_pieces"), [*keys, "_piece"], how)
        .drop("_piece")
    )


def find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Materialize the keys with more than `max_rows` rows and their `_rows` counts. Return None if there are none."""
    key_counts = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    skewed_keys, metrics = materialize_and_measure(
        key_counts.filter(F.col("_rows") > max_rows), keys=F.count("*")
    )
    return skewed_keys if metrics["keys"] else None


def salted_pair_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_piece: int = 500,
    max_hot_keys: int = 10_000,
    may_be_crowded: bool = True,
) -> DataFrame:
    """Inner join `left` (aliased `a`) and `right` (aliased `b`) on keys that may be skewed on both sides.

    The cost of such a key is quadratic in its row count, which adaptive query execution cannot detect. Both sides
    are salted so that each pair of salt buckets is joined in its own task. Only the list of at most `max_hot_keys`
    skewed keys is broadcast. If no key is skewed, this is a regular join. Callers that have already ruled out skew
    can pass `may_be_crowded=False` to skip detection.
    """
    if (
        not may_be_crowded
        or (skewed_keys := find_skewed_keys(left, keys, rows_per_piece)) is None
    ):
        return (
            repartition_across_cluster(left, *keys)
            .alias("a")
            .join(
                repartition_across_cluster(right, *keys).alias("b").hint("merge"),
                list(keys),
            )
        )
    hot_keys = _find_hot_keys(
        skewed_keys,
        rows_per_piece,
        max_hot_keys,
        max_pieces=2 * math.isqrt(4 * task_count(left.sparkSession)),
    )

    def salt_and_replicate(
        rows: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        salted_df = rows.join(hot_keys, list(keys), "left").withColumn(
            salt_col, _hash_salt(rows.columns)
        )
        return repartition_across_cluster(
            salted_df.withColumn(other_salt_col, _explode_salts()).drop("_pieces"),
            *keys,
            "_left",
            "_right",
        )

    a = salt_and_replicate(left, "_left", "_right").alias("a")
    b = salt_and_replicate(right, "_right", "_left").alias("b")
    return a.join(b.hint("merge"), [*keys, "_left", "_right"])


def join_logs_to_matches(
    logs: DataFrame, matches: DataFrame, key: str, matches_per_task: int = 50
) -> DataFrame:
    """Join logs to matches on `key`, returning `match_id` and `body` distributed across the cluster for parsing.

    Many matches may share one log. A regular join would produce all its copies in one task, so each log is first
    replicated across tasks in proportion to its match count.
    """
    salt_counts = matches.groupBy(key).agg(
        F.ceil(F.count("*") / matches_per_task).alias("_pieces")
    )
    replicated_logs = logs.join(salt_counts, key).selectExpr(
        key, "body", "explode(sequence(0L, _pieces - 1)) AS _piece"
    )
    salted_matches = matches.join(salt_counts, key).selectExpr(
        key, "match_id", "pmod(xxhash64(match_id), _pieces) AS _piece"
    )
    return (
        repartition_across_cluster(replicated_logs, key, "_piece")
        .join(salted_matches.hint("merge"), [key, "_piece"])
        .select("match_id", "body")
    )


def filter_by_matches(
    rows: DataFrame, matches: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the rows of the given matches, or exclude them with 'left_anti', handling skew on `match_id`.

    The match ids are broadcast if their measured size is small enough. Otherwise the largest matches are salted.
    """
    match_ids, can_broadcast = materialize_keys(
        matches.select("match_id").distinct(), "match_id"
    )
    if can_broadcast:
        return rows.join(F.broadcast(match_ids), "match_id", how)
    spread_by = ["event_seq"] if "event_seq" in rows.columns else rows.columns
    return salted_join(
        rows, match_ids, materialize(rows.groupBy("match_id").count()), spread_by, how
    )


def materialize_keys(rows: DataFrame, key: str) -> tuple[DataFrame, bool]:
    """Return the materialized rows and whether their `key` column is small enough to broadcast."""
    estimated_bytes = F.sum(
        F.zeroifnull(F.octet_length(F.col(key).cast("string")))
        + F.lit(_BYTES_PER_ENTRY).cast("bigint")
    )
    materialized_df, metrics = materialize_and_measure(
        rows, size=F.zeroifnull(estimated_bytes)
    )
    return materialized_df, metrics["size"] <= _MAX_BROADCAST_BYTES


def filter_wanted_matches(rows: DataFrame, matches: DataFrame) -> DataFrame:
    """Keep the rows of matches flagged `wanted`. `matches` must be materialized and cover every match in `rows`.

    Joins against the smaller of the wanted and unwanted sets, which usually avoids shuffling `rows`.
    """
    wanted_count, unwanted_count = matches.selectExpr(
        "count_if(wanted)", "count_if(NOT wanted)"
    ).first()
    if not unwanted_count:
        return rows
    if unwanted_count < wanted_count:
        return filter_by_matches(rows, matches.filter("NOT wanted"), "left_anti")
    return filter_by_matches(rows, matches.filter("wanted"))


def _find_hot_keys(
    key_counts: DataFrame, rows_per_piece: int, max_hot_keys: int, max_pieces: int
) -> DataFrame:
    """Return the most frequent keys, each with its number of salt buckets as `_pieces`."""
    *keys, count_col = key_counts.columns
    top_keys = (
        key_counts.filter(F.col(count_col) > rows_per_piece)
        .orderBy(F.desc(count_col), *keys)
        .limit(max_hot_keys)
    )
    salt_count = F.least(F.ceil(F.col(count_col) / rows_per_piece), F.lit(max_pieces))
    return F.broadcast(top_keys.select(*keys, salt_count.alias("_pieces")))


def _hash_salt(spread_by: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*spread_by), F.coalesce("_pieces", F.lit(1)))


def _explode_salts() -> Column:
    return F.explode(F.sequence(F.lit(0), F.coalesce("_pieces", F.lit(1)) - 1))
