"""Reports on the shrinking safe zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.analytics.movement import PLAYER_KEY, positions
from matchlake.functions.numbers import (
    CM_PER_METRE,
    all_finite,
    bucket_index,
    euclidean_distance,
)
from matchlake.operators.events import GAME_STATE, filter_by_type, select_deduplicated
from matchlake.operators.ordered import (
    Ordering,
    with_preceding_aggregate,
    with_previous,
)


def safe_circles(events: DataFrame) -> DataFrame:
    """Return each game state's `elapsed_time` and current safe `circle`."""
    return _extract_circles(events, "safetyZonePosition", "safetyZoneRadius")


def announced_circles(events: DataFrame) -> DataFrame:
    """Return the `elapsed_time` and next safe `circle` of each game state in which one has been announced."""
    return _extract_circles(
        events, "poisonGasWarningPosition", "poisonGasWarningRadius"
    ).filter("circle.radius > 0")


def with_active_circle(df: DataFrame, states: DataFrame) -> DataFrame:
    """Add the `circle` of the match's latest state at or before the row's `elapsed_time`, or null if there is none.

    This as-of join unions both sides into one timeline, partitioned by match and minute, in which a state sorts before
    rows with the same timestamp.
    """
    timeline = df.withColumn("_is_row", F.lit(True)).unionByName(
        states.select(
            "match_id",
            "elapsed_time",
            F.struct("elapsed_time", "event_seq", "circle").alias("_state"),
        ),
        allowMissingColumns=True,
    )
    forward_filled = with_preceding_aggregate(
        timeline, _match_ordering("_is_row"), F.max, F.col("_state"), "_state"
    )
    return forward_filled.filter("_is_row").select(*df.columns, "_state.circle")


def safe_zone_exposure(events: DataFrame) -> DataFrame:
    """Measure how often and how far each player was outside the active safe circle."""
    player_positions = select_deduplicated(
        positions(events), "player_name", "elapsed_time", "x", "y"
    )
    cm_outside = euclidean_distance(("x", "circle.x"), ("y", "circle.y")) - F.col(
        "circle.radius"
    )
    return (
        with_active_circle(player_positions, safe_circles(events))
        .withColumn("metres_outside", F.when(cm_outside > 0, cm_outside / CM_PER_METRE))
        .groupBy(*PLAYER_KEY)
        .agg(
            F.count("*").alias("positions"),
            F.count("circle").alias("with_circle"),
            F.count("metres_outside").alias("outside_circle"),
            F.max("metres_outside").alias("farthest_m"),
        )
    )


def safe_zone_phases(events: DataFrame) -> DataFrame:
    """Group consecutive states with the same announced circle into phases, with the centre's shift between phases."""
    ordering = _match_ordering("event_seq")
    is_phase_start = ~F.col("circle").eqNullSafe(F.col("previous.circle"))
    centre_shift = (
        euclidean_distance(
            ("circle.x", "previous.circle.x"), ("circle.y", "previous.circle.y")
        )
        / CM_PER_METRE
    )
    states = with_previous(announced_circles(events), ordering, "circle")
    states = states.withColumns(
        {
            "starts": is_phase_start.cast("bigint"),
            "shift": F.when(is_phase_start, centre_shift),
        }
    )
    return (
        with_preceding_aggregate(
            states, ordering, F.sum, F.col("starts"), "earlier_starts"
        )
        .groupBy(
            "match_id",
            (F.zeroifnull("earlier_starts") + F.col("starts"))
            .cast("int")
            .alias("phase"),
        )
        .agg(
            F.min("elapsed_time").alias("first_time"),
            F.max("elapsed_time").alias("last_time"),
            F.count("*").alias("states"),
            F.min("circle.x").alias("warning_zone_x"),
            F.min("circle.y").alias("warning_zone_y"),
            F.min("circle.radius").alias("warning_zone_radius"),
            F.max("shift").alias("shift_m"),
        )
    )


def _match_ordering(tie_breaker: str) -> Ordering:
    return Ordering(
        ["match_id"], ["elapsed_time", tie_breaker], [bucket_index("elapsed_time", 60)]
    )


def _extract_circles(
    events: DataFrame, centre_field: str, radius_field: str
) -> DataFrame:
    x = f"gameState.{centre_field}.x"
    y = f"gameState.{centre_field}.y"
    radius = f"gameState.{radius_field}"
    states = filter_by_type(events, GAME_STATE).filter(
        all_finite("gameState.elapsedTime", x, y, radius)
    )
    circle = F.struct(x, y, F.col(radius).alias("radius"))
    return select_deduplicated(
        states, "gameState.elapsedTime AS elapsed_time", circle=circle
    )
