"""Incrementally maintained views of an event stream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from matchlake.functions.columns import evaluate_once
from matchlake.functions.numbers import bucket_index, finite_or_null
from matchlake.functions.times import MICROS_PER_SECOND, utc_date, utc_date_text
from matchlake.operators.events import (
    ATTACK,
    DAMAGE,
    KILL,
    POSITION,
    event_time,
    filter_by_type,
    with_event_micros,
    with_map_name,
)
from matchlake.operators.joins import join_null_safe
from matchlake.session import cached, session_options
from matchlake.storage.warehouse import Change, Warehouse, key_bucket, list_partitions
from matchlake.streaming.copies import select_deduplicated_stream

MAP_EVENT_RATES = "map_event_rates"
PLAYER_STATE = "player_state"
COMBAT_SESSIONS = "combat_sessions"

_PLAYER_KEYS = ["match_id", "player_name"]
_WINDOW_KEYS = ["map_name", "window_start"]
_WINDOW_COUNTS = ["row_count", "attacks", "kills"]

# Partition for the few sessions that span more than one UTC date.
_OVERNIGHT_PARTITION = "overnight"


def map_event_rates(
    events: DataFrame, manifests: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Count rows, attacks and kills per map in ten-minute windows that slide every five minutes.

    Each batch is pre-aggregated per match so that large matches do not skew the join with the manifests. Its counts
    are then added to the stored windows, each of which records the last batch applied to it.
    The table is partitioned by date, and a batch touches only the partitions containing its windows.
    """
    window_date = utc_date_text("window_start")

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(_count_by_window(batch, manifests)) as windows:
            if warehouse.exists(MAP_EVENT_RATES):
                windows = _merge_window_counts(
                    windows,
                    warehouse.read(
                        MAP_EVENT_RATES, list_partitions(windows, window_date)
                    ),
                    batch_id,
                )
            warehouse.publish(
                {
                    MAP_EVENT_RATES: Change.upsert(
                        _with_batch_id(windows, batch_id), *_WINDOW_KEYS
                    ).within(window_date)
                }
            )

    return events.select("match_id", "_T", "_D").writeStream.foreachBatch(upsert_batch)


def write_attack_hits(
    events: DataFrame, output_path: str, max_delay_seconds: int = 5
) -> DataStreamWriter:
    """Join attacks to their damage within `max_delay_seconds`, in any arrival order, and append to a Parquet table."""
    max_delay_micros = max_delay_seconds * MICROS_PER_SECOND
    combat_events = with_event_micros(events.filter("attackId >= 0"))
    attacks = select_deduplicated_stream(
        filter_by_type(combat_events, ATTACK),
        "attackId",
        "micros AS fired_at",
        "weapon.itemId AS weapon_id",
    )
    hits = select_deduplicated_stream(
        filter_by_type(combat_events, DAMAGE),
        "attackId",
        "micros",
        "victim.name",
        damage=finite_or_null("damage"),
    )
    # The join key includes a time bucket, so an attack ID reused throughout a match only joins nearby events.
    # Buckets are wide enough that few attacks span two of them and have to be stored in state twice.
    bucket_micros = 20 * max_delay_micros
    buckets = F.sequence(
        bucket_index("fired_at", bucket_micros),
        bucket_index(F.col("fired_at") + max_delay_micros, bucket_micros),
    )
    attacks = attacks.withColumn("period", F.explode(buckets))
    hits = hits.withColumn(
        "period", bucket_index("micros", bucket_micros)
    ).withColumnRenamed("event_seq", "damage_seq")
    return (
        attacks.join(hits, ["match_id", "attackId", "period"])
        .filter((F.col("micros") - F.col("fired_at")).between(0, max_delay_micros))
        .selectExpr(
            "match_id",
            "event_seq AS attack_seq",
            "damage_seq",
            "weapon_id",
            "name AS victim_name",
            "damage",
        )
        .writeStream.format("parquet")
        .option("path", output_path)
    )


def player_state(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Track each player's latest position and kill and death counts. Each batch upserts the changed players."""
    position = F.struct(
        finite_or_null("elapsedTime").alias("elapsed_time"),
        "event_seq",
        finite_or_null("character.location.x").alias("location_x"),
        finite_or_null("character.location.y").alias("location_y"),
        finite_or_null("character.health").alias("health"),
    )
    # Duplicate positions cannot change the maximum, so only the much rarer kill events need deduplication state.
    positions = filter_by_type(events, POSITION).select(
        "match_id",
        F.col("character.name").alias("player_name"),
        F.when(finite_or_null("elapsedTime").isNotNull(), position).alias("position"),
    )
    kill_outcomes = select_deduplicated_stream(
        filter_by_type(events, KILL), "killer.name AS killer", "victim.name AS victim"
    ).selectExpr(
        "match_id",
        "stack(2, nullif(killer, victim), true, victim, false) AS (player_name, won)",
    )
    players = (
        positions.unionByName(kill_outcomes, allowMissingColumns=True)
        .filter("player_name IS NOT NULL")
        .groupBy(*_PLAYER_KEYS)
        .agg(
            F.max("position").alias("latest"),
            F.count_if("won").alias("kills"),
            F.count_if(~F.col("won")).alias("deaths"),
        )
        .select(*_PLAYER_KEYS, "latest.*", "kills", "deaths")
        .drop("event_seq")
    )

    def upsert_batch(batch: DataFrame, _: int) -> None:
        # Stateful streaming disables AQE. Without it the warehouse cannot rebalance rows by bucket, and every task
        # would write a small file to every bucket. The stateful operators are already planned at this point.
        with session_options(
            batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            warehouse.publish(
                {
                    PLAYER_STATE: Change.upsert(batch, *_PLAYER_KEYS).within(
                        key_bucket("match_id")
                    )
                }
            )

    return players.writeStream.outputMode("update").foreachBatch(upsert_batch)


def combat_sessions(
    events: DataFrame, warehouse: Warehouse, gap_seconds: int = 15
) -> DataStreamWriter:
    """Sessionize each player's attacks, replacing stored sessions that a late attack extends or merges.

    Spark's streaming session windows emit only after the watermark passes, so sessions are merged per batch instead.
    New attacks are merged with the stored sessions within the session gap, reading only the relevant date partitions.
    """
    attack_events = with_event_micros(filter_by_type(events, ATTACK)).filter(
        "attacker.name IS NOT NULL"
    )
    attacks = select_deduplicated_stream(
        attack_events,
        "attacker.name AS player_name",
        "micros",
        "weapon.itemId AS weapon_id",
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(_aggregate_bursts(batch, gap_seconds)) as bursts:
            # This consumes the whole batch, which is required to commit streaming state even if the batch is skipped.
            dates = list_partitions(bursts, _explode_days_within_gap(gap_seconds))
            existing_df = _with_batch_id(
                _sessionize(bursts, gap_seconds), batch_id
            ).limit(0)
            if warehouse.exists(COMBAT_SESSIONS):
                existing_df = warehouse.read(
                    COMBAT_SESSIONS, [*dates, _OVERNIGHT_PARTITION]
                )
            if existing_df.filter(F.col("batch_id") >= batch_id).isEmpty():
                affected_df = _filter_sessions_within_gap(
                    existing_df, bursts, gap_seconds
                )
                merged_df = _with_batch_id(
                    _sessionize(bursts.unionByName(affected_df), gap_seconds), batch_id
                )
                change = Change.replace(
                    merged_df,
                    affected_df.select(*_PLAYER_KEYS, "started_at", "ended_at"),
                )
                warehouse.publish({COMBAT_SESSIONS: change.within(_session_day())})

    return attacks.writeStream.foreachBatch(merge_batch)


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))


def _merge_window_counts(
    windows: DataFrame, stored: DataFrame, batch_id: int
) -> DataFrame:
    """Add a batch's counts to the stored counts, skipping windows the batch was already applied to."""
    return (
        join_null_safe(
            windows,
            stored.select(*_WINDOW_KEYS, F.struct("*").alias("stored")),
            _WINDOW_KEYS,
            "left",
        )
        .filter(F.col("stored").isNull() | (F.col("stored.batch_id") < batch_id))
        .selectExpr(
            *_WINDOW_KEYS,
            *(
                f"{name} + coalesce(stored.{name}, 0) AS {name}"
                for name in _WINDOW_COUNTS
            ),
        )
    )


def _session_day() -> Column:
    start_date = utc_date_text("started_at")
    end_date = utc_date_text("ended_at")
    return F.when(start_date == end_date, start_date).otherwise(_OVERNIGHT_PARTITION)


def _explode_days_within_gap(gap_seconds: int) -> Column:
    gap = F.make_dt_interval(secs=F.lit(gap_seconds))
    dates = F.sequence(
        utc_date(F.col("started_at") - gap), utc_date(F.col("ended_at") + gap)
    )
    return F.explode(dates.cast("array<string>"))


def _count_by_window(events: DataFrame, manifests: DataFrame) -> DataFrame:
    match_counts = (
        events.withColumn("time", evaluate_once(event_time()))
        .groupBy(
            "match_id",
            F.window("time", "10 minutes", "5 minutes")["start"].alias("window_start"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("_T") == ATTACK).alias("attacks"),
            F.count_if(F.col("_T") == KILL).alias("kills"),
        )
    )
    return (
        with_map_name(match_counts, manifests)
        .groupBy(*_WINDOW_KEYS)
        .agg(*(F.sum(name).alias(name) for name in _WINDOW_COUNTS))
    )


def _aggregate_bursts(attacks: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate each player's attacks into `gap_seconds` buckets. Attacks in a bucket always share a session."""
    return (
        attacks.groupBy(
            *_PLAYER_KEYS,
            bucket_index("micros", gap_seconds * MICROS_PER_SECOND).alias("period"),
        )
        .agg(
            F.timestamp_micros(F.min("micros")).alias("started_at"),
            F.timestamp_micros(F.max("micros")).alias("ended_at"),
            F.count("*").alias("attacks"),
            F.collect_set("weapon_id").alias("weapon_ids"),
        )
        .drop("period")
    )


def _filter_sessions_within_gap(
    sessions: DataFrame, bursts: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return the sessions within `gap_seconds` of the time range covered by the player's new bursts."""
    gap = F.make_dt_interval(secs=F.lit(gap_seconds))
    time_bounds = bursts.groupBy(*_PLAYER_KEYS).agg(
        (F.min("started_at") - gap).alias("earliest"),
        (F.max("ended_at") + gap).alias("latest"),
    )
    return (
        sessions.join(time_bounds, _PLAYER_KEYS)
        .filter("ended_at >= earliest AND started_at <= latest")
        .select(*bursts.columns)
    )


def _sessionize(bursts: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each player's bursts into sessions when they overlap or are at most `gap_seconds` apart."""
    duration_seconds = (F.unix_micros("ended_at") - F.unix_micros("started_at")).cast(
        "decimal(20)"
    ) / MICROS_PER_SECOND
    return (
        bursts.groupBy(
            *_PLAYER_KEYS,
            F.session_window(
                "started_at", F.make_interval(secs=duration_seconds + gap_seconds)
            ),
        )
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("attacks").alias("attacks"),
            F.array_distinct(F.flatten(F.collect_set("weapon_ids"))).alias(
                "weapon_ids"
            ),
        )
        .drop("session_window")
        .withColumn("weapons", F.size("weapon_ids").cast("bigint"))
    )
