"""Profile the service's responses for a few matches: flattened tables, JSON structure and event summaries."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators import flatten
from matchlake.operators.documents import ITEM_TYPES, count_items
from matchlake.operators.events import KILL, first_kills, top_event_types
from matchlake.operators.joins import join_logs_to_matches
from matchlake.operators.samples import get_first_matches
from matchlake.operators.shapes import describe_json_structure
from matchlake.scratch import materialize
from matchlake.session import run_concurrently
from matchlake.sources.match_service import MatchService
from matchlake.storage.warehouse import Change, ParquetWarehouse


def explore_sampled_matches(
    samples: DataFrame,
    service: MatchService,
    output: ParquetWarehouse,
    matches_per_sample: int = 2,
) -> DataFrame:
    """Fetch the first matches of each sample, publish the exploration tables and return a summary per sample entry.

    The flattened tables are `matches`, `participants`, `rosters`, `assets` and `events`. The profiling tables are
    `document_shapes`, `log_shapes`, `log_sizes`, `top_event_types` and `first_kills`. A failed request skips
    only the affected match or log, leaving its counts null.
    """
    entries = materialize(get_first_matches(samples, matches_per_sample))
    to_fetch = (
        entries.dropna(subset="match_id")
        .groupBy("match_id")
        .agg(F.min_by("shard", "sample_id").alias("shard"))
    )
    documents = materialize(
        service.documents(to_fetch).filter("outcome = 'ok'").select("match_id", "body")
    )
    item_counts = materialize(count_items(documents))
    tasks = {
        "documents": partial(_build_document_tables, documents),
        "logs": partial(_build_log_tables, item_counts, service),
    }
    with flatten.record_options(output.spark):
        tables = run_concurrently(output.spark, tasks)
    output.publish(
        {
            name: Change.overwrite(df)
            for name, df in (tables["documents"] | tables["logs"]).items()
        }
    )

    top_types = (
        output.read("top_event_types")
        .filter("rank = 1")
        .selectExpr("match_id", "event_type AS top_event_type")
    )
    match_stats = item_counts.join(output.read("log_sizes"), "match_id", "left").join(
        top_types, "match_id", "left"
    )
    return entries.join(match_stats, "match_id", "left").select(
        "sample_id", "position", *match_stats.columns
    )


def _build_document_tables(documents: DataFrame) -> dict[str, DataFrame]:
    items = flatten.extract_item_records(documents, *ITEM_TYPES)
    return {
        "matches": flatten.flatten_records(flatten.extract_match_records(documents)),
        "participants": flatten.flatten_participants(items),
        "rosters": flatten.flatten_rosters(items),
        "assets": flatten.flatten_assets(items),
        "document_shapes": describe_json_structure(documents),
    }


def _build_log_tables(
    matches: DataFrame, service: MatchService
) -> dict[str, DataFrame]:
    urls = matches.filter("telemetry_url <> ''").select("telemetry_url").distinct()
    downloads = service.logs(urls).filter("outcome = 'saved'")
    logs = materialize(join_logs_to_matches(downloads, matches, "telemetry_url"))
    records = flatten.extract_event_records(logs)
    events = materialize(_select_summary_fields(records))
    event_counts = events.groupBy("match_id").agg(
        F.count("*").alias("event_count"),
        F.count_if(F.col("_T") == KILL).alias("kills"),
    )
    return {
        "events": flatten.flatten_records(records),
        "log_shapes": describe_json_structure(logs),
        "log_sizes": logs.select("match_id")
        .join(event_counts, "match_id", "left")
        .fillna(0),
        "top_event_types": top_event_types(events),
        "first_kills": first_kills(events),
    }


def _select_summary_fields(records: DataFrame) -> DataFrame:
    """Select the typed fields needed for the summaries from already parsed events."""
    role_cols = (
        F.struct(flatten.text_at(f"{role}.name").alias("name")).alias(role)
        for role in ("killer", "victim")
    )
    text_cols = (
        flatten.text_at(key).alias(key) for key in ("_T", "damageTypeCategory")
    )
    return records.select(
        "match_id", F.col("event_seq").cast("bigint"), *text_cols, *role_cols
    )
