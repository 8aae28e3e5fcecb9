"""Elo ratings computed from placements without enumerating the player pairs in a match.

A player's expected score against a pool of opponents is a smooth function of the player's own rating. Its values at
a few fixed ratings (nodes) are simple sums over the pool, and Chebyshev interpolation reconstructs it to double
precision. The cost is therefore linear in the number of players, even for a lobby with millions of them.

Throughout, `gained` is a rating's offset from `INITIAL_RATING`, and `radius` bounds its absolute value. The
interpolation nodes lie at `radius * cos(angle)`, for evenly spaced angles.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.times import utc_date
from matchlake.operators.documents import extract_human_appearances
from matchlake.operators.ordered import Ordering, with_preceding_aggregate
from matchlake.scratch import materialize, materialize_and_measure

INITIAL_RATING = 1500.0
K_FACTOR = 32
ELO_SCALE = 400

_PLAYERS_PER_CHUNK = 1000


def skill_ratings(documents: DataFrame) -> DataFrame:
    """Compute Elo ratings for human accounts against opponents with a different placement, one UTC day at a time.

    Each day, an account's rating changes by `K_FACTOR` times its mean residual (actual minus expected score).
    """
    by_day = _entries(documents).hint("rebalance", "day")
    entries, entry_metrics = materialize_and_measure(
        by_day, "day", days=F.collect_set("day")
    )
    offsets = entries.select("account_id", F.lit(0.0).alias("gained")).limit(0)
    max_offset = 0.0
    updated = F.zeroifnull(F.sum("gained")) + F.zeroifnull(
        K_FACTOR * F.sum("surprise") / F.sum("comparisons")
    )
    for day in sorted(entry_metrics["days"]):
        radius = 2.0 ** math.ceil(math.log2(max(max_offset, 4 * K_FACTOR)))
        residuals = _daily_residuals(
            offsets, entries.filter(F.col("day") == day), radius
        )
        summed = (
            offsets.unionByName(residuals, allowMissingColumns=True)
            .groupBy("account_id")
            .agg(updated.alias("gained"))
        )
        offsets, offset_metrics = materialize_and_measure(
            summed, widest=F.max(F.abs("gained"))
        )
        max_offset = offset_metrics["widest"]
    totals = entries.groupBy("account_id").agg(
        F.sum("comparisons").alias("comparisons"),
        F.count_distinct("day").alias("days_rated"),
    )
    return offsets.select(
        "account_id", (INITIAL_RATING + F.col("gained")).alias("rating")
    ).join(totals, "account_id")


def _entries(documents: DataFrame) -> DataFrame:
    """Return each account's `place` per match, with counts of `tied` players, `comparisons` and comparisons `won`."""
    appearances = extract_human_appearances(documents).filter(
        "created_at IS NOT NULL AND win_place IS NOT NULL"
    )
    day = F.unix_date(utc_date("created_at")).alias("day")
    placements = materialize(
        appearances.groupBy("match_id", day, "account_id").agg(
            F.min("win_place").alias("place")
        )
    )
    tie_counts = placements.groupBy("match_id", "place").agg(F.count("*").alias("tied"))
    placement_order = Ordering(["match_id"], ["place"], [F.shiftright("place", 16)])
    standings = (
        with_preceding_aggregate(
            tie_counts, placement_order, F.sum, F.col("tied"), "ahead"
        )
        .join(
            tie_counts.groupBy("match_id").agg(F.sum("tied").alias("players")),
            "match_id",
        )
        .withColumn("comparisons", F.col("players") - F.col("tied"))
        .selectExpr(
            "match_id",
            "place",
            "players",
            "tied",
            "comparisons",
            "comparisons - coalesce(ahead, 0) AS won",
        )
    )
    return placements.join(standings.filter("comparisons > 0"), ["match_id", "place"])


def _daily_residuals(
    offsets: DataFrame, entries: DataFrame, radius: float
) -> DataFrame:
    """Return rows where `sum(surprise) / sum(comparisons)` per account is its mean of actual minus expected score.

    An entry's opponents are its match's pool minus its own placement's pool. Each pool's sums at the nodes are
    partially aggregated before the shuffle and joined back on a salted key, so large lobbies are spread across tasks.
    """
    num_points = _num_interpolation_points(radius)
    angles = [math.pi * (k + 0.5) / num_points for k in range(num_points)]
    pools_sql = (
        "stack(2, bigint(NULL), players, 1, place, tied, -1) AS (pool, size, sign)"
    )
    members = (
        entries.join(offsets, "account_id", "left")
        .selectExpr(
            "match_id",
            "account_id",
            "won",
            "comparisons",
            "coalesce(gained, 0D) AS gained",
            pools_sql,
        )
        .withColumns(
            {
                "pool": F.struct("match_id", "pool"),
                "pieces": F.ceil(F.col("size") / _PLAYERS_PER_CHUNK),
            }
        )
    )
    strength_sql = f"pow(10, gained / {ELO_SCALE})"
    sum_exprs = (
        f"sum(1 / (1 + strength * {10 ** (-radius * math.cos(angle) / ELO_SCALE)}D))"
        for angle in angles
    )
    pool_sums = (
        members.withColumn("strength", F.expr(strength_sql))
        .groupBy("pool", "pieces")
        .agg(F.expr(f"array({', '.join(sum_exprs)})").alias("sums"))
        .selectExpr("pool", "sums", "explode(sequence(0L, pieces - 1)) AS piece")
    )
    weighted_sql = f"transform(sums, (value, k) -> value * {_interpolation_weight_sql(f'pi() * (k + 0.5D) / {num_points}', num_points)})"
    expected_sql = (
        f"sign * aggregate({weighted_sql}, 0D, (total, part) -> total + part)"
    )
    # Each entry appears twice, once per pool, so the expected score is doubled to match `won` and `comparisons`.
    residual_sql = f"won - 2 * {expected_sql} AS surprise"
    return (
        members.selectExpr(
            "*",
            "pmod(xxhash64(account_id), pieces) AS piece",
            f"acos(gained / {radius}D) AS own_angle",
        )
        .join(pool_sums, ["pool", "piece"])
        .selectExpr("account_id", residual_sql, "comparisons")
    )


def _num_interpolation_points(radius: float) -> int:
    """Return the node count for an error of about 1e-15. Error shrinks with distance to the curve's complex poles."""
    nearest_pole = math.pi * ELO_SCALE / math.log(10)
    return math.ceil(math.log(1e15) / math.asinh(nearest_pole / radius))


def _interpolation_weight_sql(angle: str, num_points: int) -> str:
    """Build SQL for the weight of the node at `angle`, evaluated at `own_angle`: the mean of two Dirichlet kernels."""
    kernel_args = (f"(own_angle {sign} {angle})" for sign in "+-")
    kernels = (
        f"coalesce(try_divide(sin({num_points - 0.5}D * {x}), sin({x} / 2)), {2 * num_points - 1})"
        for x in kernel_args
    )
    return f"({' + '.join(kernels)}) / {2 * num_points}"
