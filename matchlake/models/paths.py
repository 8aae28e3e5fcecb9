"""Forecasting a player's next position."""

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.analytics.circles import announced_circles, with_active_circle
from matchlake.analytics.movement import (
    MAX_SPEED_METRES_PER_SECOND,
    player_ordering,
    positions,
)
from matchlake.functions.numbers import CM_PER_METRE, euclidean_distance, finite_or_null
from matchlake.functions.times import time_literal
from matchlake.models.training import (
    TRAINING_CUTOFF,
    build_feature_vector,
    fit_and_reload,
    report,
)
from matchlake.operators.events import event_time, select_deduplicated
from matchlake.operators.ordered import with_previous
from matchlake.scratch import materialize, materialize_and_measure

_MAX_STEP_SECONDS = 60


def forecast_next_position(
    events: DataFrame, folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the next position for each position at or after the cutoff, and report the median error.

    Displacement is a linear combination of the last two velocities and the direction to the announced circle. Both
    axes share weights, since the game has no preferred direction. Without training data, no movement is predicted.
    """
    examples, counts = materialize_and_measure(
        _build_examples(events, cutoff), usable=F.count_if("teaches")
    )
    scored = examples.filter("NOT is_training").withColumns(
        {"predicted_x": F.col("x"), "predicted_y": F.col("y")}
    )
    if counts["usable"]:
        x_rows, y_rows = (_training_rows(examples, axis) for axis in "xy")
        regression = LinearRegression(
            fitIntercept=False, regParam=1e-3, solver="normal"
        )
        model = fit_and_reload(regression, x_rows.union(y_rows), folder)
        for axis in "xy":
            displacements = model.transform(
                scored.withColumn("features", _axis_features(axis))
            )
            predicted = F.coalesce(finite_or_null(f"{axis} + prediction"), axis)
            scored = displacements.withColumn(f"predicted_{axis}", predicted).drop(
                "features", "prediction"
            )
    errors = {
        "median_error_m": euclidean_distance(
            ("next_x", "predicted_x"), ("next_y", "predicted_y")
        ),
        "median_error_standing_still_m": euclidean_distance(
            ("next_x", "x"), ("next_y", "y")
        ),
    }
    medians = scored.agg(
        *(
            F.percentile_approx(cm / CM_PER_METRE, 0.5).alias(name)
            for name, cm in errors.items()
        )
    )
    report(
        events.sparkSession,
        folder,
        training_rows=counts["usable"],
        **medians.first().asDict(),
    )
    return scored.select(
        "match_id", "event_seq", "next_x", "next_y", "predicted_x", "predicted_y"
    )


def _build_examples(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Join recent velocities, the active circle and the next position to each position but a player's first and last.

    `teaches` marks rows usable for training: all their positions precede the cutoff and the next step is valid. To
    prevent leakage, rows before the cutoff are only joined to game states before the cutoff.
    """
    trajectories = materialize(_positions_with_velocity(events, cutoff))
    previous_positions = trajectories.selectExpr(
        "match_id",
        "event_seq AS previous_seq",
        "velocity AS earlier_velocity",
        "known AS earlier_known",
    )
    next_positions = trajectories.selectExpr(
        "match_id",
        "previous_seq AS event_seq",
        "x AS next_x",
        "y AS next_y",
        "known AND velocity IS NOT NULL AS next_known",
    )
    training_circles = announced_circles(
        events.filter(event_time() < time_literal(cutoff))
    )
    return (
        with_active_circle(trajectories.filter("is_training"), training_circles)
        .union(
            with_active_circle(
                trajectories.filter("NOT is_training"), announced_circles(events)
            )
        )
        .join(previous_positions, ["match_id", "previous_seq"], "left")
        .join(next_positions, ["match_id", "event_seq"])
        .withColumn(
            "teaches", F.expr("known AND next_known AND coalesce(earlier_known, true)")
        )
    )


def _positions_with_velocity(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return positions that have a predecessor, with their `velocity`. `known` is true if both precede the cutoff."""
    is_training = event_time() < time_literal(cutoff)
    deduplicated = materialize(
        select_deduplicated(
            positions(events),
            "player_name",
            "elapsed_time",
            "x",
            "y",
            is_training=is_training,
        )
    )
    seconds = F.col("elapsed_time") - F.col("previous.elapsed_time")
    metres = euclidean_distance(("x", "previous.x"), ("y", "previous.y")) / CM_PER_METRE
    # Respawns, glitches and long gaps between events do not reflect real movement, so their velocity is null.
    is_valid_step = (
        (seconds > 0)
        & (seconds <= _MAX_STEP_SECONDS)
        & (metres <= seconds * MAX_SPEED_METRES_PER_SECOND)
    )
    velocity = F.struct(
        *(
            ((F.col(axis) - F.col(f"previous.{axis}")) / seconds).alias(axis)
            for axis in "xy"
        )
    )
    return (
        with_previous(
            deduplicated.filter("is_training IS NOT NULL"),
            player_ordering("event_seq"),
            "x",
            "y",
            "is_training",
        )
        .filter("previous IS NOT NULL")
        .withColumn("previous_seq", F.col("previous.event_seq"))
        .withColumn("velocity", F.when(is_valid_step, velocity))
        .withColumn("known", F.col("is_training") & F.col("previous.is_training"))
        .drop("previous", "player_name")
    )


def _training_rows(examples: DataFrame, axis: str) -> DataFrame:
    displacement = F.col(f"next_{axis}") - F.col(axis)
    return examples.filter("teaches").select(
        _axis_features(axis).alias("features"), displacement.alias("label")
    )


def _axis_features(axis: str) -> Column:
    latest_velocity = "coalesce(velocity, earlier_velocity)"
    circle_direction = (
        f"try_divide(circle.{axis} - {axis}, hypot(circle.x - x, circle.y - y))"
    )
    return build_feature_vector(
        f"{latest_velocity}.{axis}",
        f"velocity.{axis} - earlier_velocity.{axis}",
        circle_direction,
        f"{circle_direction} * hypot({latest_velocity}.x, {latest_velocity}.y)",
        f"{circle_direction} * int(hypot(circle.x - x, circle.y - y) > circle.radius)",
    )
