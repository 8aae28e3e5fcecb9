"""Reports on attacks, damage and kills."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.numbers import (
    CM_PER_METRE,
    all_finite,
    bucket_index,
    euclidean_distance,
    finite_or_null,
    sum_or_zero,
)
from matchlake.functions.times import MICROS_PER_SECOND
from matchlake.operators.documents import extract_appearances
from matchlake.operators.events import (
    ATTACK,
    DAMAGE,
    DROP,
    KILL,
    LEAVE,
    PICKUP,
    POSITION,
    filter_by_type,
    select_deduplicated,
    with_event_micros,
    with_map_name,
)
from matchlake.operators.joins import join_null_safe
from matchlake.operators.ordered import exact_median
from matchlake.scratch import materialize_and_measure

_SHOT_AXES = [
    (f"attacker.location.{axis}", f"victim.location.{axis}") for axis in "xyz"
]


def is_head_shot() -> Column:
    """Return whether a damage event is a headshot; never null."""
    return F.col("damageReason").eqNullSafe("HeadShot")


def hits_with_distance(events: DataFrame) -> DataFrame:
    """Return damage events with valid attacker and victim locations, adding the distance between them as `metres`."""
    hits = filter_by_type(events, DAMAGE).filter(
        all_finite(*(path for pair in _SHOT_AXES for path in pair))
    )
    return hits.withColumn("metres", euclidean_distance(*_SHOT_AXES) / CM_PER_METRE)


def attacks_with_hits(events: DataFrame, **attack_columns: Column) -> DataFrame:
    """Return one row per `match_id` and `attack_id`, with its `hits`, total `damage` and the given columns.

    If an attack was logged more than once, its first event is used. Damage with no matching attack is ignored.
    Attacks and hits are combined in a single aggregation, which needs one scan and no join.
    """
    attack_struct = F.struct(
        "event_seq", *(column.alias(name) for name, column in attack_columns.items())
    )
    combat_events = select_deduplicated(
        filter_by_type(events, ATTACK, DAMAGE).filter("attackId >= 0"),
        "attackId AS attack_id",
        attack=F.when(F.col("_T") == ATTACK, attack_struct),
        damage=F.when(F.col("_T") == DAMAGE, finite_or_null("damage")),
    )
    return (
        combat_events.groupBy("match_id", "attack_id")
        .agg(
            F.min("attack").alias("attack"),
            F.count_if(F.col("attack").isNull()).alias("hits"),
            F.sum("damage").alias("damage"),
        )
        .filter("attack IS NOT NULL")
        .select(
            "match_id",
            "attack_id",
            "hits",
            "damage",
            *(f"attack.{name}" for name in attack_columns),
        )
    )


def player_match_summary(events: DataFrame) -> DataFrame:
    """Aggregate stats per match and player. Self-inflicted damage and kills count only as damage taken and deaths."""
    event_type, is_actor = F.col("_T"), F.col("acts")
    player_events = select_deduplicated(
        filter_by_type(events, ATTACK, DAMAGE, KILL, PICKUP, DROP, POSITION, LEAVE),
        "_T",
        actor=F.when(event_type == ATTACK, F.col("attacker.name"))
        .when(event_type == DAMAGE, F.nullif("attacker.name", "victim.name"))
        .when(event_type == KILL, F.nullif("killer.name", "victim.name"))
        .otherwise(F.col("character.name")),
        target=F.when(event_type.isin(DAMAGE, KILL), F.col("victim.name")),
        amount=F.when(event_type == LEAVE, finite_or_null("rideDistance")).otherwise(
            finite_or_null("damage")
        ),
    )
    return (
        player_events.selectExpr(
            "match_id",
            "_T",
            "amount",
            "stack(2, actor, true, target, false) AS (player_name, acts)",
        )
        .filter("player_name IS NOT NULL")
        .groupBy("match_id", "player_name")
        .agg(
            F.count_if(event_type == ATTACK).alias("attacks"),
            sum_or_zero("amount", where=(event_type == DAMAGE) & is_actor).alias(
                "damage_dealt"
            ),
            sum_or_zero("amount", where=(event_type == DAMAGE) & ~is_actor).alias(
                "damage_taken"
            ),
            F.count_if((event_type == KILL) & is_actor).alias("kills"),
            F.count_if((event_type == KILL) & ~is_actor).alias("deaths"),
            F.count_if(event_type == PICKUP).alias("pickups"),
            F.count_if(event_type == DROP).alias("drops"),
            F.count_if(event_type == POSITION).alias("positions"),
            sum_or_zero("amount", where=event_type == LEAVE).alias("ride_distance"),
        )
    )


def weapon_accuracy(events: DataFrame) -> DataFrame:
    """Compute each weapon's accuracy (the fraction of attacks with at least one hit) and total damage."""
    attacks = F.count("*")
    attacks_hit = F.count_if(F.col("hits") > 0)
    return (
        attacks_with_hits(events, weapon_id=F.col("weapon.itemId"))
        .groupBy("weapon_id")
        .agg(
            attacks.alias("attacks"),
            attacks_hit.alias("attacks_hit"),
            F.sum("hits").alias("hits"),
            (attacks_hit / attacks).alias("accuracy"),
            sum_or_zero("damage").alias("total_damage"),
        )
    )


def weapon_damage_by_range(events: DataFrame, band_metres: int = 25) -> DataFrame:
    """Aggregate damage and headshots per weapon and distance band. The median is exact."""
    keys = ["damage_causer_name", "range_from_m"]
    hits = select_deduplicated(
        hits_with_distance(events).filter(all_finite("damage")),
        "damageCauserName AS damage_causer_name",
        "damage",
        range_from_m=F.try_multiply(
            F.floor(F.col("metres") / band_metres), F.lit(band_metres)
        ),
        head_shot=is_head_shot(),
    )
    averages = hits.groupBy(*keys).agg(
        F.count("*").alias("hits"),
        F.avg("damage").alias("mean_damage"),
        (F.count_if("head_shot") / F.count("*")).alias("headshot_share"),
    )
    medians = exact_median(
        hits, keys, "damage", bucket_index("damage", 1 / 16)
    ).withColumnRenamed("median", "median_damage")
    return join_null_safe(averages, medians, keys).select(
        *keys, "hits", "mean_damage", "median_damage", "headshot_share"
    )


def damage_breakdown(events: DataFrame, manifests: DataFrame) -> DataFrame:
    """Roll up damage and friendly fire by map, mode and damage type. `depth` is a row's number of grouping columns."""
    rollup_columns = ["map_name", "game_mode", "damage_type_category"]
    hits = select_deduplicated(
        filter_by_type(events, DAMAGE).filter(all_finite("damage")),
        "damageTypeCategory AS damage_type_category",
        "victim.accountId AS victim_id",
        "damage",
        "attacker.teamId = victim.teamId AND attacker.name <> victim.name AS by_teammate",
    )
    per_victim = hits.groupBy("match_id", "damage_type_category", "victim_id").agg(
        F.count("*").alias("hits"),
        F.sum("damage").alias("damage"),
        sum_or_zero("damage", where=F.col("by_teammate")).alias("friendly"),
    )
    return (
        with_map_name(per_victim, manifests, "game_mode")
        .rollup(*rollup_columns)
        .agg(
            (len(rollup_columns) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("hits").alias("hits"),
            F.sum("damage").alias("total_damage"),
            F.sum("friendly").alias("friendly_damage"),
            F.count_distinct("victim_id").alias("victims"),
        )
        .select(
            "depth",
            *rollup_columns,
            "hits",
            "total_damage",
            "friendly_damage",
            "victims",
        )
    )


def kill_assists(events: DataFrame, seconds: int = 30) -> DataFrame:
    """Find the players, other than the killer, who damaged each victim in the `seconds` leading up to the kill.

    The join key includes a time bucket, so each kill joins only to hits on its victim that are close in time,
    regardless of match length or how often the victim died.
    """
    window_micros = seconds * MICROS_PER_SECOND
    victim_events = (
        with_event_micros(events)
        .withColumn("victim_name", F.col("victim.name"))
        .filter("victim.name IS NOT NULL")
    )
    kills = select_deduplicated(
        filter_by_type(victim_events, KILL),
        "victim_name",
        "killer.name AS killer",
        "micros AS killed_at",
    )
    kills = kills.withColumn(
        "period",
        F.explode(
            F.array(
                bucket_index("killed_at", window_micros) - 1,
                bucket_index("killed_at", window_micros),
            )
        ),
    )
    damage_events = (
        filter_by_type(victim_events, DAMAGE)
        .filter(finite_or_null("damage") > 0)
        .filter("attacker.name <> victim.name")
    )
    hits = select_deduplicated(
        damage_events,
        "victim_name",
        "attacker.name AS assistant_name",
        "micros",
        "damage",
    )
    hits = hits.withColumn("period", bucket_index("micros", window_micros)).drop(
        "event_seq"
    )
    return (
        kills.join(hits, ["match_id", "victim_name", "period"])
        .filter((F.col("killed_at") - F.col("micros")).between(0, window_micros))
        .filter("NOT assistant_name <=> killer")
        .groupBy(
            "match_id",
            F.col("event_seq").alias("kill_seq"),
            "assistant_name",
            "victim_name",
        )
        .agg(F.count("*").alias("hits"), F.sum("damage").alias("damage"))
    )


def kill_reconciliation(documents: DataFrame, events: DataFrame) -> DataFrame:
    """Reconcile each player's kill count in the match document against the event log, with the result in `verdict`."""
    kills = select_deduplicated(
        filter_by_type(events, KILL).filter("NOT killer.name <=> victim.name"),
        "killer.name",
    )
    logged = kills.selectExpr(
        "match_id", "name", "bigint(NULL) AS reported", "1 AS logged"
    )
    reported = extract_appearances(documents).selectExpr(
        "match_id", "name", "kills AS reported", "0 AS logged"
    )
    common_match_ids = documents.select("match_id").join(
        events.select("match_id").distinct(), "match_id"
    )
    verdict = (
        F.when(F.col("reported_kills").isNull(), "unreported")
        .when(F.col("logged_kills") == F.col("reported_kills"), "equal")
        .when(F.col("logged_kills") < F.col("reported_kills"), "log_short")
        .otherwise("log_over")
    )
    return (
        logged.unionByName(reported)
        .filter("name IS NOT NULL")
        .groupBy("match_id", F.col("name").alias("player_name"))
        .agg(
            F.sum("reported").alias("reported_kills"),
            F.sum("logged").alias("logged_kills"),
        )
        .join(common_match_ids, "match_id", "left_semi")
        .withColumn("verdict", verdict)
    )


def headshot_outliers(
    events: DataFrame, min_hits: int = 20, threshold: float = 3
) -> DataFrame:
    """Compute each account's headshot z-score against the overall rate, and flag those above `threshold`."""
    hits = select_deduplicated(
        filter_by_type(events, DAMAGE).filter("attacker.accountId IS NOT NULL"),
        "attacker.accountId AS account_id",
        "isThroughPenetrableWall AS through_wall",
        head_shot=is_head_shot(),
    )
    account_stats = hits.groupBy("account_id").agg(
        F.count("*").alias("hits"),
        F.count_if("head_shot").alias("headshots"),
        F.count_if("through_wall").alias("wall_hits"),
    )
    account_stats, metrics = materialize_and_measure(
        account_stats, rate=F.sum("headshots") / F.sum("hits")
    )
    return (
        account_stats.filter(F.col("hits") >= min_hits)
        .withColumn("rate", F.lit(metrics["rate"]).cast("double"))
        .withColumn(
            "z_score",
            F.expr(
                "try_divide(headshots - hits * rate, sqrt(hits * rate * (1 - rate)))"
            ),
        )
        .withColumn("flagged", F.coalesce(F.col("z_score") > threshold, F.lit(False)))
        .drop("rate")
    )
