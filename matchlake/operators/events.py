"""Filter, count and deduplicate typed events. Rows with the same `match_id` and `event_seq` are duplicates."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.times import parse_iso_time
from matchlake.scratch import materialize
from matchlake.sources.schemas import field_type

# Event types (values of `_T`) used by the analyses.
POSITION = "LogPlayerPosition"
GAME_STATE = "LogGameStatePeriodic"
PICKUP = "LogItemPickup"
DROP = "LogItemDrop"
RIDE = "LogVehicleRide"
LEAVE = "LogVehicleLeave"
ATTACK = "LogPlayerAttack"
DAMAGE = "LogPlayerTakeDamage"
KILL = "LogPlayerKill"

_KILL_COLUMNS = {
    "victim_name": "victim.name",
    "killer_name": "killer.name",
    "damage_type_category": "damageTypeCategory",
}

_COUNTERS = ("row_count", "times_logged")

# Together, these fields uniquely identify almost every event.
_FINGERPRINT_FIELDS = (
    "match_id",
    "_T",
    "_D",
    "attackId",
    "character.name",
    "victim.name",
)

# Bloom filter size in 64-bit words. The false positive rate is about 5% at five million keys.
_FILTER_WORDS = 1 << 19

# Offsets within a hash from which the Bloom filter bit indices are read. The low bits select the word.
_BLOOM_BIT_OFFSETS = (40, 46, 52, 58)


def filter_by_type(events: DataFrame, *event_types: str) -> DataFrame:
    """Return the events whose type exactly matches one of `event_types`."""
    return events.filter(F.col("_T").isin(*event_types))


def event_time() -> Column:
    """Return the event timestamp, or null if it cannot be parsed."""
    return parse_iso_time("_D")


def with_event_micros(events: DataFrame) -> DataFrame:
    """Add the event time in epoch microseconds as `micros`, dropping events without a valid timestamp."""
    return events.withColumn("micros", F.unix_micros(event_time())).filter(
        "micros IS NOT NULL"
    )


def select_deduplicated(
    events: DataFrame, *columns: str, **computed: Column
) -> DataFrame:
    """Select `match_id`, `event_seq` and the given columns, dropping redelivered duplicates.

    Projecting first keeps the scan and the shuffle narrow, and duplicates are combined map-side before the shuffle.
    """
    return (
        events.withColumns(computed)
        .selectExpr("match_id", "event_seq", *columns, *computed)
        .distinct()
    )


def with_map_name(
    df: DataFrame, manifests: DataFrame, *extra_columns: str
) -> DataFrame:
    """Add `map_name` and any `extra_columns` from the match's manifest; they are null if it has no manifest.

    The manifests grow with the data, so the join strategy is left to adaptive query execution, which broadcasts them
    only while they are small and otherwise splits partitions skewed by large matches. Aggregate before calling this.
    """
    return df.join(
        manifests.select("match_id", "map_name", *extra_columns), "match_id", "left"
    )


def count_events(events: DataFrame) -> DataFrame:
    """Count rows per match as `event_count`. Matches with no stored events are omitted."""
    return events.groupBy("match_id").agg(F.count("*").alias("event_count"))


def count_events_by_type(events: DataFrame) -> DataFrame:
    """Count rows per match and event type, excluding rows with a null type."""
    typed_events = events.filter("_T IS NOT NULL")
    return typed_events.groupBy("match_id", F.col("_T").alias("event_type")).agg(
        F.count("*").alias("event_count")
    )


def top_event_types(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return each match's most frequent event types. Ties are broken by ascending name."""
    rank = F.row_number().over(
        Window.partitionBy("match_id").orderBy(F.desc("event_count"), "event_type")
    )
    ranked = count_events_by_type(events).select(
        "match_id", rank.alias("rank"), "event_type", "event_count"
    )
    return ranked.filter(F.col("rank") <= limit)


def extract_kill_events(events: DataFrame) -> DataFrame:
    """Extract kill events with the victim, killer and damage type, omitting fields missing from the input schema."""
    kill_columns = (
        F.col(path).alias(name)
        for name, path in _KILL_COLUMNS.items()
        if field_type(events.schema, path)
    )
    return filter_by_type(events, KILL).select("match_id", "event_seq", *kill_columns)


def first_kills(events: DataFrame, limit: int = 5) -> DataFrame:
    """Return each match's first `limit` kills in log order. Each task applies the limit locally before the shuffle."""
    kills = extract_kill_events(events)
    kill_number = F.row_number().over(
        Window.partitionBy("match_id").orderBy("event_seq")
    )
    numbered = kills.select(
        "match_id", kill_number.alias("kill_number"), *kills.drop("match_id").columns
    )
    return numbered.filter(F.col("kill_number") <= limit)


def deduplicate(events: DataFrame) -> DataFrame:
    """Deduplicate events that were redelivered or logged again under a new `event_seq`, keeping the lowest one.

    `row_count` is the number of merged rows and `times_logged` the number of distinct sequence numbers. Grouping by
    every nested field is expensive, so it is limited to the few rows whose fingerprint hash may match another row's.
    A broadcast Bloom filter of bounded size selects those candidates; for all other rows, only the hash is shuffled.
    Hash collisions and false positives never merge distinct rows. Existing counter values are carried forward.
    """
    events = events.withColumns(
        {
            name: F.lit(1).cast("bigint")
            for name in _COUNTERS
            if name not in events.columns
        }
    )
    hashed = events.withColumn("_hash", F.xxhash64(*_FINGERPRINT_FIELDS))
    word_index, mask = _bloom_word_and_mask(F.col("_hash"))
    duplicate_hashes = hashed.groupBy("_hash").count().filter("count > 1")
    bloom_filter = materialize(
        duplicate_hashes.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
    )
    joined = hashed.join(
        F.broadcast(bloom_filter), word_index == F.col("_word"), "left"
    )
    is_candidate = F.zeroifnull("_bits").bitwiseAND(mask) == mask
    dedup_columns = events.drop("event_seq", *_COUNTERS).columns
    deduplicated = (
        joined.filter(is_candidate)
        .groupBy(*dedup_columns, "event_seq")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.max("times_logged").alias("times_logged"),
        )
        .groupBy(*dedup_columns)
        .agg(
            F.min("event_seq").alias("event_seq"),
            *(F.sum(name).alias(name) for name in _COUNTERS)
        )
    )
    return (
        joined.filter(~is_candidate)
        .drop("_hash", "_word", "_bits")
        .unionByName(deduplicated)
    )


def _bloom_word_and_mask(key: Column) -> tuple[Column, Column]:
    """Return the Bloom filter word index for a 64-bit hash and the mask of the four bits it sets in that word."""
    bits = (
        F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.shiftright(key, offset), 64)
        )
        for offset in _BLOOM_BIT_OFFSETS
    )
    return F.pmod(key, _FILTER_WORDS), reduce(
        lambda mask, bit: mask.bitwiseOR(bit), bits
    )
