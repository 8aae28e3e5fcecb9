"""Reports on player movement. Sorts and joins are bucketed by match time to spread each match across tasks."""

from pyspark.sql import Column, DataFrame, Window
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
from matchlake.operators.events import (
    KILL,
    LEAVE,
    PICKUP,
    POSITION,
    RIDE,
    filter_by_type,
    select_deduplicated,
    with_event_micros,
    with_map_name,
)
from matchlake.operators.joins import find_skewed_keys, salted_pair_join
from matchlake.operators.ordered import Ordering, with_previous
from matchlake.scratch import materialize

PLAYER_KEY = ("match_id", "player_name")
MAX_SPEED_METRES_PER_SECOND = 50

# Small enough to spread a heavily skewed player name across several tasks, even in a short match.
_SLICE_SECONDS = 60

_MAP_CELL_CM = 100 * CM_PER_METRE

# The (backward, forward) neighbour search distance along each axis.
_AxisRanges = dict[str, tuple[float, float]]

_GRID_CELL_KEY = ("match_id", "elapsed_time_cell", "x_cell", "y_cell")

# Cell width as a multiple of the search range. A position probes about 1.4 cells at this scale, versus 8 at scale 1.
_MAX_CELL_SCALE = 8

# Above this many positions per cell, pairwise comparison starts to cost as much as replicating them to smaller cells.
_MAX_CELL_ROWS = 500

# Caps the broadcast list of skewed matches that get smaller cells. Matches with the densest cells take priority.
_MAX_CROWDED_MATCHES = 10_000


def player_ordering(*tie_breakers: str) -> Ordering:
    """Return an ordering by `elapsed_time` within each match and player."""
    return Ordering(
        PLAYER_KEY,
        ["elapsed_time", *tie_breakers],
        [bucket_index("elapsed_time", _SLICE_SECONDS)],
    )


def map_cell(location: str) -> dict[str, Column]:
    """Return the `cell_x` and `cell_y` of the 100-metre grid cell containing a location."""
    return {
        f"cell_{axis}": F.floor(F.col(f"{location}.{axis}") / _MAP_CELL_CM)
        for axis in "xy"
    }


def positions(events: DataFrame) -> DataFrame:
    """Return position events with a valid name, time and location, adding `player_name`, `elapsed_time`, `x` and `y`."""
    x = "character.location.x"
    y = "character.location.y"
    valid_positions = (
        filter_by_type(events, POSITION)
        .filter(all_finite("elapsedTime", x, y))
        .filter("character.name IS NOT NULL")
    )
    return valid_positions.selectExpr(
        "*", "character.name AS player_name", "elapsedTime AS elapsed_time", x, y
    )


def movement_steps(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest position per player and timestamp, with the `previous` one and the step's `metres` and `speed`."""
    latest_values = (
        F.max_by(path, "event_seq").alias(path.split(".")[-1])
        for path in ("x", "y", *extra_columns)
    )
    latest_positions = (
        positions(events).groupBy(*PLAYER_KEY, "elapsed_time").agg(*latest_values)
    )
    return (
        with_previous(latest_positions, player_ordering(), "x", "y")
        .withColumn(
            "metres",
            euclidean_distance(("x", "previous.x"), ("y", "previous.y")) / CM_PER_METRE,
        )
        .withColumn("speed", F.expr("metres / (elapsed_time - previous.elapsed_time)"))
    )


def position_heatmap(events: DataFrame, manifests: DataFrame) -> DataFrame:
    """Count positions, matches and accounts per map and 100-metre grid cell."""
    valid_positions = filter_by_type(events, POSITION).filter(
        all_finite("character.location.x", "character.location.y")
    )
    visits = select_deduplicated(
        valid_positions, "character.accountId", **map_cell("character.location")
    )
    return (
        with_map_name(
            visits.groupBy("match_id", "cell_x", "cell_y", "accountId").count(),
            manifests,
        )
        .groupBy("map_name", "cell_x", "cell_y")
        .agg(
            F.sum("count").alias("positions"),
            F.count_distinct("match_id").alias("match_count"),
            F.count_distinct("accountId").alias("accounts"),
        )
    )


def player_travel(events: DataFrame) -> DataFrame:
    """Compute distance and top speed per match and player. Impossibly fast steps are counted separately as jumps."""
    is_jump = F.col("speed") > MAX_SPEED_METRES_PER_SECOND
    return (
        movement_steps(events)
        .groupBy(*PLAYER_KEY)
        .agg(
            F.count("*").alias("positions"),
            F.count_if(is_jump).alias("jumps"),
            sum_or_zero("metres", where=~is_jump).alias("distance_m"),
            F.max(F.when(~is_jump, F.col("speed"))).alias("top_speed"),
        )
    )


def replay_frames(
    events: DataFrame, frame_seconds: int = 10, max_gap_seconds: int = 60
) -> DataFrame:
    """Resample player locations at a fixed interval, interpolating linearly across gaps of up to `max_gap_seconds`.

    Each position generates the frames after the previous position, up to and including its own timestamp.
    """
    current_time = F.col("elapsed_time")
    previous_time = F.col("previous.elapsed_time")
    frame_time = F.col("frame_time")
    can_interpolate = current_time - previous_time <= max_gap_seconds
    is_observed = frame_time == current_time
    frames = F.sequence(
        F.floor(
            F.when(can_interpolate, previous_time).otherwise(current_time)
            / frame_seconds
        ),
        F.floor(current_time / frame_seconds),
    )

    def interpolate_location(axis: str) -> Column:
        start = F.col(f"previous.{axis}")
        end = F.col(axis)
        interpolated = start + (end - start) * (frame_time - previous_time) / (
            current_time - previous_time
        )
        return (
            F.when(is_observed, end).otherwise(interpolated).alias(f"location_{axis}")
        )

    return (
        movement_steps(events)
        .withColumn("frame", F.explode(frames))
        .withColumn("frame_time", F.try_multiply("frame", F.lit(frame_seconds)))
        .filter(
            is_observed
            | (
                can_interpolate
                & (frame_time > previous_time)
                & (frame_time < current_time)
            )
        )
        .select(
            *PLAYER_KEY,
            "frame_time",
            interpolate_location("x"),
            interpolate_location("y"),
            is_observed.alias("observed"),
        )
    )


def zone_transitions(events: DataFrame, manifests: DataFrame) -> DataFrame:
    """Aggregate transitions between named zones per map. Time spent outside any zone does not break a transition."""
    zone = F.get("character.zone", 0)
    valid_positions = (
        filter_by_type(events, POSITION)
        .filter(all_finite("elapsedTime"))
        .filter("character.name IS NOT NULL")
    )
    visits = select_deduplicated(
        valid_positions.filter(zone != ""),
        "character.name AS player_name",
        "elapsedTime AS elapsed_time",
        place=zone,
    )
    per_match = (
        with_previous(visits, player_ordering("event_seq"), "place")
        .filter("place <> previous.place")
        .groupBy(
            "match_id",
            F.col("previous.place").alias("from_zone"),
            F.col("place").alias("to_zone"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.sum(F.expr("elapsed_time - previous.elapsed_time")).alias("seconds"),
        )
    )
    return (
        with_map_name(per_match, manifests)
        .groupBy("map_name", "from_zone", "to_zone")
        .agg(
            F.sum("moves").alias("moves"),
            (F.sum("seconds") / F.sum("moves")).alias("mean_seconds"),
        )
        .withColumn(
            "share",
            F.col("moves")
            / F.sum("moves").over(Window.partitionBy("map_name", "from_zone")),
        )
    )


def landing_zone_outcomes(
    events: DataFrame, manifests: DataFrame, early_seconds: int = 120
) -> DataFrame:
    """Count landings per map and zone, along with the deaths and pickups within `early_seconds` of landing."""
    window_micros = early_seconds * MICROS_PER_SECOND
    is_death = F.col("_T") == KILL
    player_name = F.when(is_death, F.col("victim.name")).otherwise(
        F.col("character.name")
    )
    outcomes = select_deduplicated(
        with_event_micros(filter_by_type(events, KILL, PICKUP)),
        "_T",
        "micros",
        player_name=player_name,
    )
    # The join key includes a time bucket, so each landing joins only to events that are close in time.
    time_buckets = F.array(
        bucket_index("landed_at", window_micros),
        bucket_index("landed_at", window_micros) + 1,
    )
    is_early = (F.col("micros") - F.col("landed_at")).between(0, window_micros)
    per_match = (
        _first_positions(events)
        .withColumn("period", F.explode(time_buckets))
        .join(
            outcomes.withColumn("period", bucket_index("micros", window_micros)),
            [*PLAYER_KEY, "period"],
            "left",
        )
        .groupBy(*PLAYER_KEY, "zone")
        .agg(
            F.bool_or(is_early & is_death).alias("died"),
            F.count_if(is_early & ~is_death).alias("pickups"),
        )
        .groupBy("match_id", "zone")
        .agg(
            F.count("*").alias("landings"),
            F.count_if("died").alias("early_deaths"),
            F.sum("pickups").alias("early_pickups"),
        )
    )
    totals = (
        F.sum(name).alias(name)
        for name in ("landings", "early_deaths", "early_pickups")
    )
    return with_map_name(per_match, manifests).groupBy("map_name", "zone").agg(*totals)


def enemy_encounters(
    events: DataFrame, metres: int = 50, seconds: int = 10
) -> DataFrame:
    """Find pairs of opponents with positions within `metres` and `seconds` of each other.

    Positions are self-joined on a grid keyed by match, time and location. Each one probes only the cells in its search
    range, and only forward in time, so the cost is not quadratic in match size. Cells are wide enough that most
    positions probe just one. Skewed matches get smaller cells, and any cell that is still skewed is salted across
    many tasks.
    """
    radius = metres * CM_PER_METRE
    search_ranges = {
        "elapsed_time": (0, seconds),
        "x": (radius, radius),
        "y": (radius, radius),
    }
    team_positions = positions(events).filter("character.teamId IS NOT NULL")
    deduplicated = select_deduplicated(
        team_positions, "player_name", "character.teamId", "elapsed_time", "x", "y"
    ).drop("event_seq")
    points = materialize(deduplicated).withColumns(
        {"scale": F.lit(_MAX_CELL_SCALE), "count": F.lit(1)}
    )
    skewed_cells = find_skewed_keys(
        _with_grid_cell(points, search_ranges), _GRID_CELL_KEY, _MAX_CELL_ROWS
    )
    if skewed_cells is not None:
        points = _split_skewed_cells(points, skewed_cells)
    earlier = _explode_cells_in_range(points, search_ranges)
    later = _with_grid_cell(points, search_ranges)
    return (
        salted_pair_join(
            earlier, later, _GRID_CELL_KEY, may_be_crowded=skewed_cells is not None
        )
        .withColumn("apart", euclidean_distance(("a.x", "b.x"), ("a.y", "b.y")))
        .filter(
            (F.col("b.elapsed_time") - F.col("a.elapsed_time")).between(0, seconds)
            & (F.col("apart") <= radius)
        )
        .filter("a.teamId <> b.teamId AND a.player_name <> b.player_name")
        .filter("(a.elapsed_time, a.player_name) < (b.elapsed_time, b.player_name)")
        .groupBy(
            "match_id",
            F.least("a.player_name", "b.player_name").alias("player_a"),
            F.greatest("a.player_name", "b.player_name").alias("player_b"),
        )
        .agg(
            F.sum(F.col("a.count") * F.col("b.count")).alias("contacts"),
            F.min("a.elapsed_time").alias("first_time"),
            (F.min("apart") / CM_PER_METRE).alias("closest_m"),
        )
    )


def vehicle_trips(events: DataFrame) -> DataFrame:
    """Pair each boarding with the exit that directly follows it. Unmatched events are kept and flagged in `state`."""
    details = F.struct(
        "micros",
        F.col("vehicle.vehicleId").alias("vehicle_id"),
        finite_or_null("vehicle.feulPercent").alias("fuel"),
        finite_or_null("rideDistance").alias("ride_distance"),
        finite_or_null("maxSpeed").alias("max_speed"),
    )
    valid_events = with_event_micros(filter_by_type(events, RIDE, LEAVE)).filter(
        "character.name IS NOT NULL"
    )
    vehicle_events = select_deduplicated(
        valid_events,
        "character.name AS player_name",
        "micros",
        boards=F.col("_T") == RIDE,
        details=details,
    )
    ordering = Ordering(
        PLAYER_KEY,
        ["micros", "event_seq"],
        [bucket_index("micros", _SLICE_SECONDS * MICROS_PER_SECOND)],
    )
    return (
        with_previous(vehicle_events, ordering, "boards")
        # An exit that follows a boarding inherits its `event_seq`, so the two are grouped into one trip.
        .withColumn(
            "event_seq",
            F.expr("IF(previous.boards AND NOT boards, previous.event_seq, event_seq)"),
        )
        .groupBy("match_id", "event_seq", "player_name")
        .agg(
            F.max(F.when(F.col("boards"), F.col("details"))).alias("ride"),
            F.max(F.when(~F.col("boards"), F.col("details"))).alias("exit"),
        )
        .selectExpr(
            "match_id",
            "event_seq",
            "player_name",
            "CASE WHEN ride IS NULL THEN 'no_ride' WHEN exit IS NULL THEN 'no_leave' ELSE 'complete' END AS state",
            "coalesce(ride, exit).vehicle_id AS vehicle_id",
            f"(exit.micros - ride.micros) / {MICROS_PER_SECOND} AS seconds",
            "ride.fuel - exit.fuel AS fuel_used",
            "exit.ride_distance",
            "exit.max_speed",
        )
    )


def _first_positions(events: DataFrame) -> DataFrame:
    """Return the time (`landed_at`) and `zone` of each player's first position event in a match."""
    position_struct = F.struct(
        F.col("micros").alias("landed_at"),
        "event_seq",
        F.get("character.zone", 0).alias("zone"),
    )
    return (
        with_event_micros(
            filter_by_type(events, POSITION).filter("character.name IS NOT NULL")
        )
        .groupBy("match_id", F.col("character.name").alias("player_name"))
        .agg(F.min(position_struct).alias("first"))
        .select(*PLAYER_KEY, "first.landed_at", "first.zone")
    )


def _split_skewed_cells(points: DataFrame, crowded: DataFrame) -> DataFrame:
    """Reduce the cell `scale` of each match with skewed cells, based on the row count of its densest cell.

    Smaller cells cannot separate identical positions, so in those matches they are collapsed to one row with a `count`.
    """
    max_cell_counts = crowded.groupBy("match_id").agg(F.max("_rows").alias("_rows"))
    skewed_matches = max_cell_counts.orderBy(F.desc("_rows"), "match_id").limit(
        _MAX_CROWDED_MATCHES
    )
    joined = points.join(F.broadcast(skewed_matches), "match_id", "left")
    scale = F.greatest(
        F.floor(_MAX_CELL_SCALE * F.cbrt(_MAX_CELL_ROWS / F.col("_rows"))), F.lit(1)
    )
    rescaled = (
        joined.filter("_rows IS NOT NULL")
        .withColumn("scale", scale)
        .drop("_rows", "count")
    )
    return (
        joined.filter("_rows IS NULL")
        .drop("_rows")
        .unionByName(materialize(rescaled.groupBy(*rescaled.columns).count()))
    )


def _with_grid_cell(points: DataFrame, search_ranges: _AxisRanges) -> DataFrame:
    return points.withColumns(
        {
            f"{axis}_cell": bucket_index(axis, _cell_width(*axis_range))
            for axis, axis_range in search_ranges.items()
        }
    )


def _explode_cells_in_range(points: DataFrame, search_ranges: _AxisRanges) -> DataFrame:
    for axis, axis_range in search_ranges.items():
        points = points.withColumn(
            f"{axis}_cell",
            F.explode(_cells_in_range(axis, *axis_range, _cell_width(*axis_range))),
        )
    return points


def _cell_width(lookback: float, lookahead: float) -> Column:
    return F.col("scale") * float(lookback + lookahead or 1)


def _cells_in_range(
    axis: str, lookback: float, lookahead: float, width: Column
) -> Column:
    # Pad the range so rounding cannot drop a neighbour on the boundary; the exact filter runs after the join.
    margin = width * 1e-6
    return F.sequence(
        bucket_index(F.col(axis) - (lookback + margin), width),
        bucket_index(F.col(axis) + (lookahead + margin), width),
    )
