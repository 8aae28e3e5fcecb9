"""Cheat detection: rank accounts for review by how far they deviate from the population baseline."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.analytics.combat import attacks_with_hits, is_head_shot
from matchlake.analytics.movement import movement_steps
from matchlake.functions.numbers import bucket_index
from matchlake.operators.events import DAMAGE, filter_by_type, select_deduplicated
from matchlake.operators.joins import join_null_safe
from matchlake.operators.ordered import Ordering, with_row_number
from matchlake.scratch import materialize, materialize_and_measure

SIGNALS = ("accuracy", "headshot", "wall_hit", "speed")

_MEDIAN_SQUARED_Z = 0.455


def detect_cheating_accounts(
    events: DataFrame, significance_level: float = 0.05
) -> DataFrame:
    """Rank every account by its excess of hits, headshots, hits through walls and unusually fast steps.

    Baselines are computed per weapon from all events, so that snipers are compared with snipers. Each signal is a
    z-score of the account's count against the baseline, adjusted for overdispersion, and `score` is the L2 norm of
    the positive z-scores. The `flagged` threshold is Bonferroni-corrected for the number of accounts, so the
    probability of any false positive stays near or below `significance_level`.
    A flag calls for review and is not proof of cheating.
    """
    z = F.col("z")
    scored = (
        _adjust_for_overdispersion(_z_scores(materialize(_count_trials(events))))
        .groupBy("account_id")
        .agg(
            F.sum("trials").alias("observations"),
            *(
                F.max(F.when(F.col("signal") == signal, z)).alias(f"{signal}_z")
                for signal in SIGNALS
            ),
            F.max(F.when(z > 0, F.struct(z, "signal")))["signal"].alias("main_signal"),
            F.round(F.sqrt(F.sum(F.greatest(z, F.lit(0)) ** 2)), 6).alias("score"),
        )
    )
    accounts, counts = materialize_and_measure(scored, accounts=F.count("*"))
    # Chi-square survival function with four degrees of freedom, one per signal.
    half_chi_square = F.col("score") ** 2 / 2
    p_value = F.exp(-half_chi_square) * (1 + half_chi_square)
    return _with_rank(accounts).withColumn(
        "flagged", p_value * counts["accounts"] < significance_level
    )


def _count_trials(events: DataFrame) -> DataFrame:
    """Count binomial trials and successes per account, signal and weapon."""
    attacks = attacks_with_hits(
        events, account_id=F.col("attacker.accountId"), weapon=F.col("weapon.itemId")
    )
    hits = select_deduplicated(
        filter_by_type(events, DAMAGE).filter(
            "NOT attacker.accountId <=> victim.accountId"
        ),
        "attacker.accountId AS account_id",
        "damageCauserName AS weapon",
        "isThroughPenetrableWall AS wall",
        head=is_head_shot(),
    )
    steps, speed_stats = materialize_and_measure(
        movement_steps(events, "character.accountId")
        .filter("speed IS NOT NULL")
        .selectExpr("accountId AS account_id", "speed"),
        top_speed=F.percentile_approx("speed", 0.99),
    )
    is_fast = F.col("speed") > speed_stats["top_speed"]
    observations = [
        attacks.selectExpr(
            "account_id", "weapon", "'accuracy' AS signal", "hits > 0 AS success"
        ),
        hits.selectExpr(
            "account_id",
            "weapon",
            "stack(2, 'headshot', head, 'wall_hit', wall) AS (signal, success)",
        ),
        steps.withColumns(
            {"weapon": F.lit(None), "signal": F.lit("speed"), "success": is_fast}
        ).drop("speed"),
    ]
    return (
        reduce(DataFrame.unionByName, observations)
        .filter("account_id IS NOT NULL AND success IS NOT NULL")
        .groupBy("account_id", "signal", "weapon")
        .agg(F.count("*").alias("trials"), F.count_if("success").alias("successes"))
    )


def _z_scores(trials: DataFrame) -> DataFrame:
    """Compute a z-score per account and signal, comparing observed successes with the per-weapon baseline rates."""
    baselines = trials.groupBy("signal", "weapon").agg(
        (F.sum("successes") / F.sum("trials")).alias("rate")
    )
    return (
        join_null_safe(trials, baselines, ["signal", "weapon"])
        .groupBy("account_id", "signal")
        .agg(
            F.sum("trials").alias("trials"),
            F.sum("successes").alias("seen"),
            F.sum(F.col("trials") * F.col("rate")).alias("expected"),
        )
        .withColumn("z", _binomial_z(F.col("seen"), F.col("expected"), F.col("trials")))
    )


def _adjust_for_overdispersion(scores: DataFrame) -> DataFrame:
    """Shrink each `z` for between-player variance, which would otherwise flag any skilled player given enough trials.

    With overdispersion `spread`, the variance of `z` is `1 + spread * (trials - 1)`. `spread` is estimated per signal
    as the median over accounts with enough data, which is robust to a minority of cheaters.
    """
    dispersion = F.try_divide(
        F.col("z") ** 2 / _MEDIAN_SQUARED_Z - 1, F.col("trials") - 1
    )
    medians = (
        scores.filter("expected >= 5")
        .groupBy("signal")
        .agg(F.percentile_approx(dispersion, 0.5).alias("spread"))
    )
    variance = 1 + F.greatest("spread", F.lit(0)) * (F.col("trials") - 1)
    return scores.join(medians, "signal", "left").withColumn(
        "z", F.col("z") / F.sqrt(variance)
    )


def _binomial_z(observed: Column, expected: Column, trials: Column) -> Column:
    """Return the binomial deviance residual. The standard z-score would overstate significance for rare events."""
    outcomes = ((observed, expected), (trials - observed, trials - expected))
    deviance = sum(
        F.zeroifnull(2 * count * F.log(F.try_divide(count, baseline)))
        for count, baseline in outcomes
    )
    return F.sign(observed - expected) * F.sqrt(F.greatest(deviance, F.lit(0)))


def _with_rank(accounts: DataFrame) -> DataFrame:
    """Add a `rank` by descending score. Many accounts score exactly 0, so ties are split by hash to avoid skew."""
    keyed = accounts.withColumns(
        {"innocence": -F.col("score"), "lot": F.xxhash64("account_id")}
    )
    slices = [
        bucket_index("innocence", 0.01),
        F.struct("innocence", F.shiftright("lot", 54)),
    ]
    return with_row_number(
        keyed, Ordering([], ["lot", "account_id"], slices), "rank"
    ).drop("innocence", "lot")
