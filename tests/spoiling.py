"""Copy a snapshot, injecting edge-case values of every data type. All injected values are synthetic test data."""

import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from matchlake.sources.schemas import TABLES

EDGE_CASE_STRINGS = [
    "",
    " ",
    "a",
    "A",
    "é",
    "🎮",
    "￿",
    "[x]",
    '{"a": 1}',
    "~t",
    'x"y\\',
    "null",
    "ai.",
    "a\nb",
    "007",
]
EDGE_CASE_TIMESTAMPS = [
    "",
    "soon",
    "2024-01-05",
    "2024-01-05T10:00:00+05:30",
    "1969-12-31T23:59:59.5Z",
    "2024-02-30T00:00:00Z",
]
EDGE_CASE_DOUBLES = [
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -5.0,
    10.0,
    5_000.0,
    -10_000.0,
]
EDGE_CASE_JSON_VALUES = [
    None,
    [],
    {},
    [1, "a", None],
    [[]],
    {"k": {"K": 1, "k": 2}},
    True,
    1.5,
    -3,
    "12",
    "NaN",
    *EDGE_CASE_STRINGS,
]

# Columns that are guaranteed to be non-null in a snapshot.
_KEY_COLUMNS = {
    "match_id",
    "event_seq",
    "sample_id",
    "shard",
    "response_id",
    "download_id",
    "file_id",
    "record_id",
    "id",
}
_KEY_COLUMNS |= {
    "telemetry_url",
    "fetched_at",
    "written_at",
    "run_at",
    "page_offset",
    "page_limit",
}


def write_corrupted_snapshot(
    source_dir: str, target_dir: Path, fraction: float = 0.02
) -> None:
    """Copy a snapshot with a `fraction` of values (including nested ones) corrupted, rows shuffled and some events duplicated."""
    rng = random.Random(9)
    for table_name in TABLES:
        table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        rows = [
            _corrupt_row(row, table.schema, rng, fraction) for row in table.to_pylist()
        ]
        if table_name == "telemetry_events":
            rows = list(
                {(row["match_id"], row["event_seq"]): row for row in rows}.values()
            )
            rows += rng.choices(rows, k=len(rows) // 20)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            target_dir / f"{table_name}.parquet",
        )


def _corrupt_row(
    row: dict, schema: pa.Schema, rng: random.Random, fraction: float
) -> dict:
    for field in schema:
        if field.name == "body":
            row["body"] = _corrupt_body(row["body"], rng, fraction)
        elif field.name not in _KEY_COLUMNS:
            row[field.name] = _corrupt_value(row[field.name], field, rng, fraction)
    return row


def _corrupt_value(value, field: pa.Field, rng: random.Random, fraction: float):
    if rng.random() < fraction:
        if pa.types.is_list(field.type):
            return rng.choice([None, [], [None], (value or []) * 2])
        edge_cases_by_type = {
            pa.string(): EDGE_CASE_STRINGS,
            pa.float64(): EDGE_CASE_DOUBLES,
            pa.int64(): [-1, 0, 1],
        }
        return rng.choice(
            [
                None,
                *(
                    EDGE_CASE_TIMESTAMPS
                    if field.name == "_D"
                    else edge_cases_by_type.get(field.type, [])
                ),
            ]
        )
    if isinstance(value, dict):
        return {
            subfield.name: _corrupt_value(value[subfield.name], subfield, rng, fraction)
            for subfield in field.type
        }
    if isinstance(value, list):
        return [
            _corrupt_value(element, field.type.value_field, rng, fraction)
            for element in value
        ]
    return value


def _corrupt_body(body: str | None, rng: random.Random, fraction: float) -> str | None:
    try:
        document = json.loads(body or "")
    except ValueError:
        return body
    return json.dumps(
        _corrupt_json(document, rng, fraction), ensure_ascii=rng.random() < 0.5
    )


def _corrupt_json(value, rng: random.Random, fraction: float):
    if rng.random() < fraction:
        return rng.choice(EDGE_CASE_JSON_VALUES)
    if isinstance(value, dict):
        return {
            key: _corrupt_json(child, rng, fraction)
            for key, child in value.items()
            if rng.random() > fraction / 2
        }
    if isinstance(value, list):
        return [_corrupt_json(element, rng, fraction) for element in value]
    return value
