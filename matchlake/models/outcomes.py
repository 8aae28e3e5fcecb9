"""Binary classifiers for match wins, attack hits and account churn."""

from datetime import datetime, timedelta

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.analytics.combat import attacks_with_hits
from matchlake.functions.numbers import finite_or_null
from matchlake.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY, time_literal
from matchlake.models.training import (
    TRAINING_CUTOFF,
    build_feature_vector,
    one_hot_encode,
    predict_probability,
)
from matchlake.operators.documents import extract_appearances, extract_human_appearances
from matchlake.operators.events import event_time
from matchlake.scratch import materialize

_FEATURE_COLUMNS = (
    "kills",
    "headshot_kills",
    "damage_dealt",
    "time_survived",
    "walk_distance",
    "ride_distance",
)


def predict_match_win(
    documents: DataFrame, folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each participant's win probability from post-match statistics, for matches at or after the cutoff."""
    players = materialize(
        extract_appearances(documents)
        .filter("created_at IS NOT NULL")
        .select(
            "match_id",
            "id",
            "created_at",
            "win_place",
            "duration",
            "game_mode",
            *_FEATURE_COLUMNS,
        )
    )
    match_stats = players.groupBy("match_id").agg(
        F.count("*").alias("players"),
        F.max("time_survived").alias("longest"),
        F.sum(F.col("kills").cast("double")).alias("all_kills"),
    )
    features = build_feature_vector(
        *(f"log1p({name})" for name in _FEATURE_COLUMNS),
        "time_survived IS NULL",
        "time_survived = longest",
        "try_divide(time_survived, longest)",
        "least(coalesce(try_divide(time_survived, duration), 0), 1)",
        "try_divide(kills, all_kills)",
        "log(players)",
        *one_hot_encode("game_mode", 16),
    )
    labelled = players.filter("win_place IS NOT NULL").join(match_stats, "match_id")
    examples = labelled.select(
        "match_id",
        F.col("id").alias("participant_id"),
        (F.col("win_place") == 1).alias("won"),
        (F.col("created_at") < time_literal(cutoff)).alias("is_training"),
        features.alias("features"),
    )
    return predict_probability(examples, "won", "win_probability", folder)


def predict_attack_hit(
    events: DataFrame, folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the hit probability of each attack at or after the cutoff, using only features of the attack event."""
    feature_columns = {
        "weapon_id": F.col("weapon.itemId"),
        "weapon_kind": F.col("weapon.subCategory"),
        "attack_type": F.col("attackType"),
        "in_vehicle": F.col("attacker.isInVehicle"),
        "health": finite_or_null("attacker.health"),
    }
    attacks = attacks_with_hits(events, time=event_time(), **feature_columns).filter(
        "time IS NOT NULL"
    )
    hasher = FeatureHasher(
        inputCols=list(feature_columns), outputCol="features", numFeatures=4096
    )
    examples = hasher.transform(attacks).select(
        "match_id",
        "attack_id",
        (F.col("hits") > 0).alias("hit"),
        (F.col("time") < time_literal(cutoff)).alias("is_training"),
        "features",
    )
    return predict_probability(examples, "hit", "hit_probability", folder)


def predict_account_churn(
    documents: DataFrame, folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that each known human account plays no match in the week starting at the cutoff.

    Training examples are built as of one week earlier, so no data at or after the cutoff leaks into the model.
    """
    as_of_time = F.when(
        F.col("is_training"), time_literal(cutoff - timedelta(days=7))
    ).otherwise(time_literal(cutoff))
    days_ago = (F.unix_micros(as_of_time) - F.unix_micros("created_at")) / (
        SECONDS_PER_DAY * MICROS_PER_SECOND
    )
    activity = (
        extract_human_appearances(documents)
        .filter("created_at IS NOT NULL")
        .withColumn("is_training", F.explode(F.lit([True, False])))
        .groupBy("account_id", "is_training")
        .agg(
            (F.count_if((days_ago <= 0) & (days_ago > -7)) == 0).alias("churned"),
            F.min(F.when(days_ago > 0, days_ago)).alias("days_idle"),
            F.count_if((days_ago > 0) & (days_ago <= 7)).alias("last_week"),
            F.count_if((days_ago > 0) & (days_ago <= 14)).alias("last_fortnight"),
        )
        .filter("days_idle IS NOT NULL")
    )
    features = build_feature_vector(
        "log1p(days_idle)", "log1p(last_week)", "log1p(last_fortnight)"
    )
    examples = activity.select(
        "account_id", "churned", "is_training", features.alias("features")
    )
    return predict_probability(
        examples, "churned", "churn_probability", folder, penalty=0.1
    )
