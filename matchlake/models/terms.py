"""Term extraction for game records."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_game_terms(text: Column, *array_columns: str) -> Column:
    """Return all distinct lowercase tokens in `text`, plus a term like 'platforms:3' for each id in `array_columns`."""
    tokens = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.array_distinct(
        F.flatten(F.array_compact(F.array(tokens, *map(_id_terms, array_columns))))
    )


def _id_terms(entries: str) -> Column:
    return F.transform(
        F.array_compact(f"{entries}.id"),
        lambda entry_id: F.concat(F.lit(f"{entries}:"), entry_id),
    )
