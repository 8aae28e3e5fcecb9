"""Reports on item pickups and drops."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.events import (
    DROP,
    PICKUP,
    filter_by_type,
    select_deduplicated,
    with_map_name,
)
from matchlake.scratch import materialize_and_measure


def loot_flow(events: DataFrame, manifests: DataFrame) -> DataFrame:
    """Count pickups and drops per map, zone and category. An event counts in each of its zones, or null if none."""
    item_events = select_deduplicated(
        filter_by_type(events, PICKUP, DROP),
        "_T",
        "item.category",
        "character.zone AS places",
    )
    per_match = (
        item_events.withColumn(
            "zone", F.explode_outer(F.array_except("places", F.lit(["", None])))
        )
        .groupBy("match_id", "zone", "category")
        .agg(
            F.count_if(F.col("_T") == PICKUP).alias("taken"),
            F.count_if(F.col("_T") == DROP).alias("dropped"),
        )
    )
    return (
        with_map_name(per_match, manifests)
        .groupBy("map_name", "zone", "category")
        .agg(
            F.sum("taken").alias("pickups"),
            F.sum("dropped").alias("drops"),
            (F.sum("taken") - F.sum("dropped")).alias("net_taken"),
            F.count("*").alias("match_count"),
        )
    )


def loot_association_rules(
    events: DataFrame, min_support: float = 0.05, min_confidence: float = 0.5
) -> DataFrame:
    """Mine association rules with FP-Growth over the item types each player picked up in a match."""
    item_type = F.concat("item.category", F.lit("/"), "item.subCategory")
    pickups = (
        filter_by_type(events, PICKUP)
        .select("match_id", "character.name", item_type.alias("kind"))
        .dropna()
    )
    # A basket is a set, so its size is bounded by the number of item types in the game.
    baskets = (
        pickups.groupBy("match_id", "name")
        .agg(F.collect_set("kind").alias("items"))
        .select("items")
    )
    baskets, metrics = materialize_and_measure(baskets, size=F.count("*"))
    model = FPGrowth(
        minSupport=_adjusted_min_support(min_support, metrics["size"]),
        minConfidence=min_confidence,
    ).fit(baskets)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * metrics["size"]).cast("bigint").alias("baskets"),
        "confidence",
        "lift",
    )


def _adjusted_min_support(min_support: float, basket_count: int) -> float:
    """Return a support half a basket below the required count, so rounding cannot drop itemsets at the threshold."""
    return (
        (math.ceil(Fraction(str(min_support)) * basket_count) - 0.5) / basket_count
        if basket_count
        else min_support
    )
