"""Operational reports on ingestion: data quality, coverage, activity and sampling."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.json_text import is_json_array, is_json_object
from matchlake.functions.numbers import all_finite, sum_or_zero
from matchlake.functions.times import utc_date
from matchlake.operators.events import (
    POSITION,
    count_events,
    event_time,
    select_deduplicated,
)
from matchlake.operators.joins import join_null_safe, filter_by_matches
from matchlake.operators.manifests import build_manifests
from matchlake.operators.ordered import (
    Ordering,
    with_preceding_aggregate,
    with_row_number,
)
from matchlake.operators.samples import get_distinct_matches
from matchlake.scratch import materialize
from matchlake.storage.warehouse import Change, Warehouse

SAMPLED_EVENTS = "sampled_events"


def telemetry_quality_report(events: DataFrame, manifests: DataFrame) -> DataFrame:
    """Count duplicates, missing event types, invalid timestamps, late events and invalid positions per match.

    An event is late if its timestamp is earlier than that of a preceding event in the log.
    """
    has_valid_location = all_finite(
        *(f"character.location.{axis}" for axis in "xyz")
    ).eqNullSafe(True)
    deduplicated = select_deduplicated(
        events,
        time=event_time(),
        untagged=F.coalesce("_T", F.lit("")) == "",
        bad_position=(F.col("_T") == POSITION) & ~has_valid_location,
    )
    # Sequence numbers may be sparse. Two levels of buckets keep every window below 2**24 rows for any 64-bit values.
    log_order = Ordering(
        ["match_id"],
        ["event_seq"],
        [F.shiftright("event_seq", bits) for bits in (40, 16)],
    )
    checks = {
        "untagged": F.col("untagged"),
        "bad_times": F.col("time").isNull(),
        "late_events": F.col("time") < F.col("latest_so_far"),
        "bad_positions": F.col("bad_position"),
    }
    return (
        with_preceding_aggregate(
            deduplicated, log_order, F.max, F.col("time"), "latest_so_far"
        )
        .groupBy("match_id")
        .agg(
            F.count("*").alias("events"),
            *(F.count_if(condition).alias(name) for name, condition in checks.items()),
        )
        .join(count_events(events), "match_id")
        .selectExpr(
            "match_id",
            "event_count AS row_count",
            "event_count - events AS repeated_rows",
            *checks,
        )
        .join(
            manifests.select("match_id", F.lit(True).alias("has_manifest")),
            "match_id",
            "left",
        )
        .fillna({"has_manifest": False})
    )


def ingestion_coverage(
    samples: DataFrame, documents: DataFrame, manifests: DataFrame, events: DataFrame
) -> DataFrame:
    """Count the matches that reached each ingestion stage, by the shard and date of their first listing."""
    stages = {
        "with_document": documents,
        "with_manifest": manifests,
        "with_events": count_events(events),
    }
    matches = get_distinct_matches(samples, first_by="fetched_at")
    for stage, table in stages.items():
        matches = matches.join(
            table.select("match_id", F.lit(True).alias(stage)), "match_id", "left"
        )
    return matches.groupBy("shard", utc_date("fetched_at").alias("listed_on")).agg(
        F.count("*").alias("listed"),
        *(F.count(stage).alias(stage) for stage in stages),
        F.count_if(
            F.col("with_document") & F.col("with_manifest") & F.col("with_events")
        ).alias("complete"),
    )


def service_health(
    samples: DataFrame, documents: DataFrame, logs: DataFrame
) -> DataFrame:
    """Summarise the outcomes and response bytes of saved requests per endpoint and UTC day."""
    responses = [
        _validate_responses(samples, "samples", is_json_object("body")),
        _validate_responses(documents, "documents", is_json_object("body")),
        _validate_responses(logs, "logs", is_json_array("body")),
    ]
    status = F.col("status")
    return (
        reduce(DataFrame.unionByName, responses)
        .groupBy("endpoint", "fetched_on")
        .agg(
            F.count("*").alias("requests"),
            F.count_if("whole").alias("usable"),
            F.count_if(~F.col("whole")).alias("broken"),
            F.count_if(status == 429).alias("throttled"),
            F.count_if(~status.isin(200, 429)).alias("refused"),
            F.count_if(status.isNull()).alias("timeouts"),
            sum_or_zero("body_bytes").alias("body_bytes"),
        )
    )


def stale_manifests(manifests: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each stored manifest `field` that differs from the value derived from the latest match document.

    A document without a telemetry URL produces no manifest, so it never marks a stored one as stale.
    """
    fields = ("telemetry_url", "map_name", "game_mode")
    latest = build_manifests(documents).filter("outcome = 'written'")
    comparisons = (
        F.struct(
            F.lit(field).alias("field"),
            F.col(f"stored.{field}").alias("stored_value"),
            F.col(f"latest.{field}").alias("latest_value"),
        )
        for field in fields
    )
    joined = manifests.alias("stored").join(latest.alias("latest"), "match_id")
    return joined.select("match_id", F.inline(F.array(*comparisons))).filter(
        "NOT stored_value <=> latest_value"
    )


def daily_map_activity(manifests: DataFrame) -> DataFrame:
    """Count matches per map and day, with a rolling seven-day total and daily share. Missing days are zero-filled."""
    dated = manifests.filter("match_created_at IS NOT NULL")
    daily_counts = dated.groupBy(
        "map_name", utc_date("match_created_at").alias("match_date")
    ).count()
    date_range = daily_counts.select(
        F.sequence(F.min("match_date"), F.max("match_date"))
    ).scalar()
    date_spine = (
        daily_counts.select("map_name").distinct().withColumn("days", date_range)
    )
    rolling_window = (
        Window.partitionBy("map_name").orderBy("match_date").rowsBetween(-6, 0)
    )
    date_window = Window.partitionBy("match_date")
    return (
        daily_counts.union(date_spine.select("map_name", F.explode("days"), F.lit(0)))
        .groupBy("map_name", "match_date")
        .agg(F.sum("count").alias("match_count"))
        .withColumn("matches_7d", F.sum("match_count").over(rolling_window))
        .withColumn(
            "day_share",
            F.try_divide("match_count", F.sum("match_count").over(date_window)),
        )
    )


def sample_whole_matches(
    manifests: DataFrame,
    events: DataFrame,
    output: Warehouse,
    one_in_n: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Sample stored matches, stratified by map and mode, and publish their complete logs. Sample sizes round up.

    Matches with the lowest seeded hash of their id are selected, so the sample does not depend on row order.
    """
    strata_cols = ["map_name", "game_mode"]
    population = materialize(
        manifests.select("match_id", *strata_cols).join(
            count_events(events), "match_id"
        )
    )
    hashed = population.withColumn("lot", F.xxhash64(F.lit(seed), "match_id"))
    ranked = with_row_number(
        hashed,
        Ordering(strata_cols, ["lot", "match_id"], [F.shiftright("lot", 52)]),
        "place",
    )
    sampled = materialize(
        join_null_safe(
            ranked,
            population.groupBy(*strata_cols).agg(F.count("*").alias("stratum_size")),
            strata_cols,
        )
        .filter((F.col("place") - 1) * one_in_n < F.col("stratum_size"))
        .select("match_id", *strata_cols, "stratum_size", "event_count")
    )
    output.publish(
        {SAMPLED_EVENTS: Change.overwrite(filter_by_matches(events, sampled))}
    )
    return sampled


def _validate_responses(
    responses: DataFrame, endpoint: str, is_valid_body: Column
) -> DataFrame:
    """Flag in `whole` whether each response body is valid. The flag is null unless the status is 200."""
    return responses.select(
        F.lit(endpoint).alias("endpoint"),
        utc_date("fetched_at").alias("fetched_on"),
        "status",
        F.when(F.col("status") == 200, is_valid_body).alias("whole"),
        F.octet_length("body").alias("body_bytes"),
    )
