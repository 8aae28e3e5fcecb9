"""Helpers for building small test inputs and comparing results."""

import json
import math
import os
import uuid
from collections import Counter
from collections.abc import Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from importlib.resources import files
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from matchlake.queries import Query
from matchlake.sources.match_service import MatchService
from matchlake.sources.schemas import TABLES
from matchlake.sources.transport import RecordedTransport

RUN_TIME = datetime(2024, 2, 1, tzinfo=UTC)
START_TIME = datetime(2024, 1, 5, 10, tzinfo=UTC)


def data_folder(name: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame for the input table `name` from dicts. Omitted fields are null."""
    schema = TABLES[name]
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def numbered(spark: SparkSession, values: Iterable, column_ddl: str) -> DataFrame:
    """Create a DataFrame with an index column `n` and a value column whose name and type are given by `column_ddl`."""
    return spark.createDataFrame(list(enumerate(values)), f"n int, {column_ddl}")


def json_values(keys: Iterable[str]) -> st.SearchStrategy:
    """Return a Hypothesis strategy for nested JSON values, including strings that look like arrays or objects."""
    strings = st.text('[]{}"~\\1aé ', max_size=4)
    scalars = (
        st.none()
        | st.booleans()
        | st.integers(-99, 99)
        | st.sampled_from([0.5, 1.0, -2.25])
        | strings
    )
    object_keys = st.sampled_from(list(keys))
    return st.recursive(
        scalars,
        lambda children: st.lists(children, max_size=3)
        | st.dictionaries(object_keys, children),
        max_leaves=6,
    )


def make_event(tag: str | None, elapsed_seconds: float = 0, **fields) -> dict:
    return {
        "_T": tag,
        "_D": (START_TIME + timedelta(seconds=elapsed_seconds)).isoformat(),
        **fields,
    }


def events(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a telemetry events DataFrame. `match_id` defaults to 'm' and `event_seq` to the row index."""
    return table(
        spark,
        "telemetry_events",
        ({"match_id": "m", "event_seq": i, **row} for i, row in enumerate(rows)),
    )


def make_player(
    name: str | None, x: float = 0, y: float = 0, team: int | None = None, **fields
) -> dict:
    location = {"x": x, "y": y, "z": 0}
    return {
        "name": name,
        "accountId": f"account.{name}",
        "teamId": team,
        "location": location,
        **fields,
    }


def make_position_event(
    name: str | None,
    elapsed_seconds: float,
    x: float = 0,
    y: float = 0,
    **player_fields,
) -> dict:
    return make_event(
        "LogPlayerPosition",
        elapsed_seconds,
        elapsedTime=elapsed_seconds,
        character=make_player(name, x, y, **player_fields),
    )


def make_damage_event(
    attacker: str | None,
    victim: str,
    elapsed_seconds: float = 0,
    damage: float = 10,
    **fields,
) -> dict:
    participants = {
        "attacker": make_player(attacker) if attacker else None,
        "victim": make_player(victim),
    }
    return make_event(
        "LogPlayerTakeDamage", elapsed_seconds, damage=damage, **participants, **fields
    )


def create_responses_df(
    spark: SparkSession, name: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame of recorded responses from (key, status, body) rows, oldest first. Non-string bodies are serialized to JSON."""
    id_col, key_col = TABLES[name].names[:2]
    return table(
        spark,
        name,
        (
            {
                id_col: i,
                key_col: value,
                "fetched_at": START_TIME,
                "status": status,
                "body": serialize_body(body),
            }
            for i, (value, status, body) in enumerate(rows)
        ),
    )


def serialize_body(body) -> str | None:
    return body if body is None or isinstance(body, str) else json.dumps(body)


def make_recorded_service(
    spark: SparkSession,
    match_responses: Iterable[tuple] = (),
    logs: Iterable[tuple] = (),
) -> MatchService:
    return MatchService(
        RecordedTransport(
            create_responses_df(spark, "match_responses", match_responses),
            "match_id",
            "response_id",
        ),
        RecordedTransport(
            create_responses_df(spark, "telemetry_responses", logs),
            "telemetry_url",
            "download_id",
        ),
    )


def sample(*match_ids: str | None) -> dict:
    return {
        "data": {
            "relationships": {
                "matches": {
                    "data": [
                        {"type": "match", "id": match_id} for match_id in match_ids
                    ]
                }
            }
        }
    }


def make_asset(url: str, name: str = "telemetry") -> dict:
    return {"type": "asset", "attributes": {"name": name, "URL": url}}


def make_match_document(
    created_at: str,
    player_stats: Iterable[dict],
    teams: Iterable[Iterable[int]] = (),
    **attributes,
) -> dict:
    """Build a match document with the given participant stats. Each team lists its members by index into `player_stats`."""
    included = [
        {"type": "participant", "id": f"p{i}", "attributes": {"stats": stats}}
        for i, stats in enumerate(player_stats)
    ]
    for i, members in enumerate(teams):
        relationships = {
            "participants": {"data": [{"id": f"p{member}"} for member in members]}
        }
        included.append(
            {"type": "roster", "id": f"r{i}", "relationships": relationships}
        )
    return {
        "data": {"attributes": {"createdAt": created_at, **attributes}},
        "included": included,
    }


def documents(spark: SparkSession, **bodies) -> DataFrame:
    return spark.createDataFrame(
        [(match_id, serialize_body(body)) for match_id, body in bodies.items()],
        "match_id string, body string",
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of plain tuples, with timestamps in UTC."""
    return _sorted_rows((df.selectExpr(*columns) if columns else df).toArrow())


def get_file_fingerprints(directory: Path, pattern: str = "*") -> dict[str, tuple]:
    """Return the (inode, mtime) of each non-hidden file, for detecting whether it has been rewritten."""
    paths = (
        path
        for path in directory.rglob(pattern)
        if path.is_file() and not path.name.startswith(".")
    )
    return {
        str(path.relative_to(directory)): (path.stat().st_ino, path.stat().st_mtime_ns)
        for path in paths
    }


def solve_exact_pagerank(edges: list[tuple]) -> dict[str, float]:
    """Compute exact PageRank scores from (source, target, weight) edges by solving the linear system."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[nodes.index(target), nodes.index(source)] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


def load_duckdb_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in (path.stem for path in Path(data_dir).glob("*.parquet")):
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def ask(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against a snapshot, with the parsed-input CTEs in scope."""
    parsed_inputs_sql = (
        files("matchlake.sources") / "sql" / "parsed_inputs.sql"
    ).read_text(encoding="utf-8")
    return (
        load_duckdb_tables(data_dir)
        .sql(f"{parsed_inputs_sql} SELECT * FROM ({sql})")
        .fetchall()
    )


def prefetch_query_results(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    queries: Mapping[str, Query],
    data_dir: str,
) -> dict[str, Future]:
    """Run the query given by the `name` parameter of each selected test that uses the requesting fixture.

    Small queries spend most of their time in planning, so several run concurrently, each in its own Spark session.
    """

    def run_query(name: str) -> pa.Table:
        return queries[name](spark.newSession(), data_dir).toArrow()

    query_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


def assert_matches_sql(actual: pa.Table, data_dir: str, sql: str) -> None:
    expected = load_duckdb_tables(data_dir).sql(sql).to_arrow_table()
    assert _schema_signature(actual) == _schema_signature(
        expected
    ), f"{_schema_signature(actual)} != {_schema_signature(expected)}"
    assert_same_rows(_sorted_rows(actual), _sorted_rows(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal, tolerating floating-point error caused by summation order."""
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _schema_signature(arrow_table: pa.Table) -> list[str]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {format_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [f"{field.name} {format_type(field.type)}" for field in arrow_table.schema]


def _sorted_rows(arrow_table: pa.Table) -> list[tuple]:
    columns = (
        c.cast(pa.timestamp("us", "UTC")) if pa.types.is_timestamp(c.type) else c
        for c in arrow_table.columns
    )
    return sorted(
        zip(*(column.to_pylist() for column in columns)),
        key=lambda row: list(map(_sort_key, row)),
    )


def _sort_key(value) -> tuple:
    if value is None or value != value:
        return (0, value is None)
    return (1, repr(value) if isinstance(value, list | dict) else value)


@contextmanager
def shuffle_writes(spark):
    """Yield a counter that is populated on exit with the shuffle write metrics (`rows` and `bytes`) of the block's jobs."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    shuffle_metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield shuffle_metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            attempt = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            shuffle_metrics.update(
                rows=attempt.shuffleWriteRecords(), bytes=attempt.shuffleWriteBytes()
            )
