"""The shape of JSON documents as paths and types, for looking at data that has no known schema.

Walking a tree of unknown depth, and telling 1.0 from 1, is beyond the built-in functions. The walk therefore runs in
Python over Arrow batches, and it counts within each document so that only distinct nodes come back.
"""

import json
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.times import utc_date
from matchlake.sources.schemas import LONG, TEXT, struct

Node = tuple[str | None, str, str]

_NODE_SCHEMA = pa.schema(
    {
        "event_type": pa.string(),
        "path": pa.string(),
        "type": pa.string(),
        "nodes": pa.int64(),
    }
)


def describe_json_structure(documents: DataFrame) -> DataFrame:
    """Replace `body` by one `path`, `type` row per node. A list is described by its first element alone.

    Bodies that are not valid JSON give no rows.
    """
    counted = _count_nodes(documents, lambda document: _collect_nodes(document, None))
    return counted.withColumn(
        "type", F.expr("explode(array_repeat(type, int(nodes)))")
    ).drop("event_type", "nodes")


def detect_schema_drift(logs: DataFrame) -> DataFrame:
    """Which paths and types the events of each type have, how often, and between which download dates."""
    dated = logs.select(utc_date("fetched_at").alias("day"), "body")
    return (
        _count_nodes(dated, _event_nodes)
        .groupBy("event_type", "path", "type")
        .agg(
            F.sum("nodes").alias("event_count"),
            F.min("day").alias("first_seen"),
            F.max("day").alias("last_seen"),
        )
    )


def _collect_nodes(root: Any, event_type: str | None) -> list[Node]:
    found, pending = [], [("$", root)]
    for path, value in pending:
        kind = type(value)
        found.append((event_type, path, kind.__name__))
        if kind is dict:
            pending += [(f"{path}.{key}", member) for key, member in value.items()]
        elif kind is list and value:
            pending.append((f"{path}[0]", value[0]))
    return found


def _event_nodes(log: Any) -> Iterator[Node]:
    for event in log if isinstance(log, list) else ():
        if isinstance(event, dict):
            tag = event.get("_T")
            if not isinstance(tag, str):
                tag = json.dumps(tag) if isinstance(tag, int | float) else None
            yield from set(_collect_nodes(event, tag))


def _refuse_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _loads(text: str, **hooks) -> Any:
    # Python refuses to convert thousands of digits, and here only the type of such a number matters.
    return json.loads(
        text,
        parse_int=lambda digits: int(digits[:1000]),
        parse_constant=_refuse_constant,
        **hooks,
    )


def _parse_json(text: str) -> Any:
    """The value of a JSON text with numbers of any length and nesting of any depth. Raises `ValueError` if invalid."""
    try:
        return json.loads(text, parse_constant=_refuse_constant)
    except json.JSONDecodeError:
        raise
    except (ValueError, RecursionError):
        return _parse_json_iteratively(text)


def _parse_json_iteratively(text: str) -> Any:
    """Parse each list and object by itself, with an empty list standing in for each of those inside it."""
    open_texts, open_children = [["["]], [[]]
    for token in re.findall(
        r'"(?:[^"\\]++|\\.)*+"|[^"\[\]{}]++|.', f"{text}]", re.DOTALL
    ):
        if not open_texts:
            raise ValueError("A bracket closes nothing")
        if token in "[{":
            open_texts.append([])
            open_children.append([])
        open_texts[-1].append(token)
        if token in "]}":
            members, children = _loads(
                "".join(open_texts.pop()), object_pairs_hook=list
            ), iter(open_children.pop())
            if token == "]":
                value = [
                    next(children) if member == [] else member for member in members
                ]
            else:
                value = {
                    key: next(children) if member == [] else member
                    for key, member in members
                }
            if open_texts:
                open_texts[-1].append("[]")
                open_children[-1].append(value)
    if open_texts or len(value) != 1:
        raise ValueError("The text is not exactly one value")
    return value[0]


def _count_nodes(
    documents: DataFrame, nodes_of: Callable[[Any], Iterable[Node]]
) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, nodes = [], []
            for row, body in enumerate(batch["body"]):
                try:
                    document = _parse_json(body.as_py() or "")
                except ValueError:
                    continue
                for node, times in Counter(nodes_of(document)).items():
                    rows.append(row)
                    nodes.append(
                        (
                            *(text and text.encode(errors="replace") for text in node),
                            times,
                        )
                    )
            if rows:
                described = batch.drop_columns(["body"]).take(rows)
                for field, values in zip(_NODE_SCHEMA, zip(*nodes)):
                    described = described.append_column(
                        field, pa.array(values, field.type)
                    )
                yield described

    schema = struct(
        documents.drop("body").schema, event_type=TEXT, path=TEXT, type=TEXT, nodes=LONG
    )
    return documents.mapInArrow(count, schema)
