"""Build the data lake paths of a match's objects, and parse keys from those paths."""

import hashlib
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Data lake path templates. The %s placeholders are keys: the ingest date, then the match id.
SILVER_FOLDER = "silver/silver_match_flow"
SILVER_MATCH_FOLDER = SILVER_FOLDER + "/%s/matches/%s"
MANIFEST_PATH = "bronze/%s/matches/%s/manifest.json"
RAW_LOG_PATH = "bronze/telemetry/%s/telemetry.json"

_SAFE_CHAR_PATTERN = "[A-Za-z0-9_-]"
_MAX_NAME_LENGTH = 255
DIGEST_MARKER = "~"

# Leave room for the column name, which is also part of a partition directory's name.
_MAX_PARTITION_VALUE_LENGTH = 200


def has_only_safe_chars(key: str) -> Column:
    """Check whether a key is non-empty and contains only ASCII letters, digits, '-' and '_'."""
    return F.col(key).rlike(rf"^{_SAFE_CHAR_PATTERN}+\z")


def is_path_safe_key(key: str, max_length: int = _MAX_NAME_LENGTH) -> Column:
    """Check whether a key can be used in a path unchanged."""
    return has_only_safe_chars(key) & (F.length(key) <= max_length)


def path_segment(key: str, max_length: int = _MAX_NAME_LENGTH) -> Column:
    """Convert a key to a single path segment. Keys are untrusted input, so unsafe ones are replaced by their digest."""
    return F.when(is_path_safe_key(key, max_length), F.col(key)).otherwise(
        F.concat(F.lit(DIGEST_MARKER), F.sha2(key, 256))
    )


def path_segment_of(value: str, max_length: int = _MAX_NAME_LENGTH) -> str:
    """Convert a Python string to a path segment. Scalar equivalent of `path_segment`."""
    is_safe = re.fullmatch(f"{_SAFE_CHAR_PATTERN}{{1,{max_length}}}", value)
    return (
        value if is_safe else DIGEST_MARKER + hashlib.sha256(value.encode()).hexdigest()
    )


def partition(key: str) -> Column:
    """Convert a key to a partition value that is safe to use in a directory name."""
    return path_segment(key, _MAX_PARTITION_VALUE_LENGTH)


def partition_of(value: str) -> str:
    """Convert a Python string to a partition value. Scalar equivalent of `partition`."""
    return path_segment_of(value, _MAX_PARTITION_VALUE_LENGTH)


def manifest_path() -> Column:
    """Build the manifest path from a row's `ingest_date` and `match_id`."""
    return F.format_string(
        MANIFEST_PATH, path_segment("ingest_date"), path_segment("match_id")
    )


def raw_log_path() -> Column:
    """Build the raw event log path from a row's `match_id`."""
    return F.format_string(RAW_LOG_PATH, path_segment("match_id"))


def silver_path() -> Column:
    """Build the silver object path from a row's `ingest_date`, `match_id` and `dataset`."""
    return F.format_string(
        f"{SILVER_MATCH_FOLDER}/%s.parquet",
        path_segment("ingest_date"),
        path_segment("match_id"),
        "dataset",
    )


def silver_path_of(ingest_date: str, match_id: str, dataset: str) -> str:
    """Build the path of a single silver object. Scalar equivalent of `silver_path`."""
    return f"{SILVER_MATCH_FOLDER}/%s.parquet" % (
        path_segment_of(ingest_date),
        path_segment_of(match_id),
        dataset,
    )


def parse_silver_path(path: str) -> dict[str, Column]:
    """Extract the lake-relative path, ingest date, match id and dataset from the full path of a silver object."""
    pattern = SILVER_MATCH_FOLDER % ("([^/]+)", "([^/]+)") + r"/(\w+)\.parquet$"
    group_names = ("silver_path", "ingest_date", "match_id", "dataset")
    return {
        name: F.regexp_extract(path, pattern, index)
        for index, name in enumerate(group_names)
    }
