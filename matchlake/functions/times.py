"""Timestamp and date helpers, always in UTC."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

# Components of an ISO 8601 timestamp in the extended format.
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"[T ]\d\d:\d\d"
_SECOND_PATTERN = r":\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

# Captures each component in a group. Also accepts missing seconds, missing separators, or a decimal comma.
_FALLBACK_ISO_PATTERN = rf"^(\d{{4}})(-?)(\d\d)\2(\d\d)(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?({_TIMEZONE_PATTERN})?)?\z"


def parse_iso_time(path: str) -> Column:
    """Parse an ISO 8601 string, truncated to microseconds. Defaults to UTC and midnight; invalid input gives null."""
    return F.expr(iso_time_sql(path))


def iso_time_sql(expr: str) -> str:
    """Build SQL for `parse_iso_time`. A plain cast would accept '2024' or '10:30', and apply the session time zone."""
    # Pad every component with its default in case it is missing, then trim the excess padding.
    padded_sql = f"regexp_replace({expr}, r'{_FALLBACK_ISO_PATTERN}', '$1-$3-$4T00$5:00$6:00$7.$80 $9Z')"
    normalized_sql = rf"regexp_replace({padded_sql}, r'T\d*(\d\d):\d*(\d\d):\d*(\d\d\.\d+) (.+?)Z?\z', 'T$1:$2:$3$4')"
    return rf"""try_cast(CASE
        WHEN {expr} RLIKE r'^{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_SECOND_PATTERN}{_TIMEZONE_PATTERN}\z' THEN {expr}
        WHEN {expr} RLIKE r'^{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_SECOND_PATTERN}\z' THEN {expr} || 'Z'
        WHEN {expr} RLIKE r'{_FALLBACK_ISO_PATTERN}' THEN {normalized_sql}
    END AS timestamp)"""


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_date_text(timestamp: Column | str) -> Column:
    """Format the UTC date of a timestamp as YYYY-MM-DD, the storage format for ingest dates."""
    return utc_date(timestamp).cast("string")


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. A naive datetime is assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def time_literal(timestamp: datetime) -> Column:
    """Return a literal timestamp column."""
    return F.lit(as_utc(timestamp).isoformat()).cast("timestamp")


def ingest_date_of(run_time: datetime) -> str:
    """Return the ingest date that a run writes its output under. Every stage derives it from the same run time."""
    return as_utc(run_time).date().isoformat()
