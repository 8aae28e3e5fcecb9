"""Weighted PageRank with a guaranteed error bound on each score."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.scratch import materialize_and_measure

_STEPS_BETWEEN_CHECKS = 8


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 9e-4,
    edges_per_task: int = 2_000_000,
) -> DataFrame:
    """Compute the `score` of each `node` in a (`source`, `target`, `weight`) edge list. Scores sum to 1.

    Dangling nodes distribute their score uniformly across all nodes. That only rescales the solution of
    `rank = 1 + damping * incoming rank`, so iterations need no global sum and several run as one Spark job. If the
    last iteration changed every rank by between `low` and `high`, each score's relative error from the fixed point
    is at most `(high - low) / (1 - high)`. Iteration stops once that bound is within `tolerance`.
    """
    links, metrics = materialize_and_measure(
        _build_transition_links(edges, damping, edges_per_task),
        most_pieces=F.max("pieces"),
        undefined=F.count_if(F.isnan("share")),
    )
    if metrics["undefined"]:
        raise ValueError("The weights of the edges must be finite")
    ranks = links.filter("is_self").select(
        "source", "pieces", F.lit(1 / (1 - damping)).alias("rank")
    )
    converged = metrics["most_pieces"] is None
    while not converged:
        for _ in range(_STEPS_BETWEEN_CHECKS):
            ranks = _propagate_ranks(
                ranks, links, split_hubs=metrics["most_pieces"] > 1
            )
        ranks, delta_stats = materialize_and_measure(
            ranks, low=F.min("change"), high=F.max("change"), mean=F.avg("change")
        )
        # The error component common to all ranks decays slowest, but rescaling removes it.
        ranks = ranks.withColumn(
            "rank", 1 + (F.col("rank") - 1) / (1 - delta_stats["mean"])
        )
        converged = delta_stats["high"] - delta_stats["low"] <= tolerance * (
            1 - delta_stats["high"]
        )
    score = F.col("rank") / ranks.agg(F.sum("rank")).scalar()
    return ranks.select(F.col("source").alias("node"), score.alias("score"))


def _build_transition_links(
    edges: DataFrame, damping: float, edges_per_task: int
) -> DataFrame:
    """Return edges with their damped transition probability as `share`, plus a zero-weight self-loop per node.

    The self-loops keep every node in each iteration's output. They also store the number of salt buckets for the
    node's outgoing edges as `pieces`.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, double(weight), target, double(NULL)) AS (source, weight)"
    )
    salt_count = F.greatest(F.ceil(F.count("weight") / edges_per_task), F.lit(1))
    nodes = endpoints.groupBy("source").agg(
        F.sum("weight").alias("outgoing"), salt_count.alias("pieces")
    )
    transitions = edges.join(nodes, "source").select(
        "source",
        F.pmod(F.xxhash64("target"), "pieces").alias("piece"),
        "target",
        (damping * F.col("weight") / F.col("outgoing")).alias("share"),
    )
    self_loops = nodes.selectExpr(
        "source",
        "0L AS piece",
        "source AS target",
        "0D AS share",
        "pieces",
        "true AS is_self",
    )
    return transitions.unionByName(self_loops, allowMissingColumns=True)


def _propagate_ranks(ranks: DataFrame, links: DataFrame, split_hubs: bool) -> DataFrame:
    """Run one iteration with a single shuffle, replicating ranks only for nodes with too many edges for one task."""
    if split_hubs:
        replicated_ranks = ranks.selectExpr(
            "source", "rank", "explode(sequence(0L, pieces - 1)) AS piece"
        )
        contributions = links.join(replicated_ranks, ["source", "piece"])
    else:
        contributions = links.join(ranks.select("source", "rank"), "source")
    new_rank = 1 + F.sum(F.col("share") * F.col("rank"))
    old_rank = F.max(F.when(F.col("is_self"), F.col("rank")))
    return contributions.groupBy(F.col("target").alias("source")).agg(
        F.max("pieces").alias("pieces"),
        new_rank.alias("rank"),
        (new_rank - old_rank).alias("change"),
    )
