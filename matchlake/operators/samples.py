"""Parse the sampled lists of recent matches that seed ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.json_text import is_json_object, parse_json_fields
from matchlake.sources.schemas import SAMPLE


def extract_match_ids(samples: DataFrame) -> DataFrame:
    """Return every entry of each valid sample with its list position. Duplicate, empty and null ids are kept."""
    return _entries(samples).drop("fetched_at")


def get_first_matches(samples: DataFrame, matches_per_sample: int = 2) -> DataFrame:
    """Return the first `matches_per_sample` entries of each sample."""
    return extract_match_ids(samples).filter(F.col("position") < matches_per_sample)


def get_distinct_matches(samples: DataFrame, first_by: str = "sample_id") -> DataFrame:
    """Deduplicate non-empty match ids, keeping `shard` and `fetched_at` from the first sample that lists each."""
    first_sample = F.min_by(
        F.struct("shard", "fetched_at"), F.struct(first_by, "sample_id")
    ).alias("first")
    return (
        _entries(samples)
        .filter("match_id <> ''")
        .groupBy("match_id")
        .agg(first_sample)
        .select("match_id", "first.*")
    )


def _entries(samples: DataFrame) -> DataFrame:
    valid_samples = samples.filter("status = 200").filter(is_json_object("body"))
    return (
        parse_json_fields(valid_samples, "body", SAMPLE)
        .select(
            "*",
            F.posexplode_outer("data.relationships.matches.data").alias(
                "position", "entry"
            ),
        )
        .filter("position IS NOT NULL")
        .selectExpr(
            "sample_id",
            "position",
            "shard",
            "entry.type",
            "entry.id AS match_id",
            "fetched_at",
        )
    )
