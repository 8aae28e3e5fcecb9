import json
import re
from dataclasses import replace
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from matchlake.datasets import STANDARD
from matchlake.errors import MissingSourceError, RowCountError
from matchlake.operators.serving import to_silver_rows
from matchlake.plans import silver as jobs
from matchlake.plans.maintenance import compact_silver_files
from matchlake.plans.serving import load_serving_tables
from matchlake.session import session_options
from matchlake.storage.bronze import BronzeLake
from matchlake.storage.folders import Folder
from matchlake.storage.match_lake import MatchLake
from matchlake.storage.silver import PackedLake
from tests.support import (
    RUN_TIME,
    make_event,
    events,
    get_file_fingerprints,
    make_damage_event,
    make_position_event,
    make_recorded_service,
    collect_sorted_rows,
    table,
)

DAY_PARTITION_PATH = "silver/silver_match_flow/2024-02-01/matches"
POSITION_DATASETS = {"player_positions": STANDARD["player_positions"]}


@pytest.fixture
def root(tmp_path):
    return tmp_path / "lake"


@pytest.fixture(params=[MatchLake, PackedLake])
def lake(request, spark, root):
    return request.param(spark, str(root))


def with_match_id(match_id, *rows):
    return [{**row, "match_id": match_id} for row in rows]


def create_manifests_df(spark, *match_ids):
    return table(
        spark,
        "stored_manifests",
        (
            {"match_id": match_id, "telemetry_url": f"url/{match_id}"}
            for match_id in match_ids
        ),
    )


def test_build_prefers_stored_events_and_is_idempotent(spark, bronze, lake):
    duplicate_event = {**make_position_event("Ann", 1, zone=["a"]), "event_seq": 0}
    stored_df = events(
        spark,
        with_match_id(
            "007", duplicate_event, duplicate_event, make_event("logplayerposition")
        )
        + with_match_id("unlisted", duplicate_event),
    )
    downloaded_log = [
        {**make_position_event("Bob", 2), "elapsedTime": "soon"},
        5,
        make_damage_event(None, "Bob"),
    ]
    logs = [
        ("url/007", 200, []),
        ("url/new", 200, downloaded_log),
        ("url/empty", 200, []),
        ("url/lost", 200, "["),
    ]
    manifests_df = create_manifests_df(spark, "007", "new", "empty", "lost")
    for _ in range(2):
        report_df = jobs.build_silver_lake(
            manifests_df,
            stored_df,
            make_recorded_service(spark, logs=logs),
            bronze,
            lake,
            RUN_TIME,
        )
        assert collect_sorted_rows(
            report_df.filter("dataset = 'player_positions'"),
            "match_id",
            "source",
            "row_count",
        ) == [
            ("007", "stored", 2),
            ("empty", "downloaded", 0),
            ("lost", "failed", None),
            ("new", "downloaded", 1),
        ]
        rows = collect_sorted_rows(
            lake.read("player_positions"),
            "match_id",
            "ingest_date",
            "elapsed_time",
            "zone",
        )
        assert rows == [("007", "2024-02-01", 1.0, ["a"])] * 2 + [
            ("new", "2024-02-01", None, None)
        ]
        assert collect_sorted_rows(
            lake.read("log_player_take_damage"), "ingested_at"
        ) == [("2024-01-05T10:00:00+00:00",)]
        assert lake.ledger().count() == 3 * 8


def test_reissued_log_replaces_only_its_match(spark, bronze, lake, root):
    event_rows = [make_position_event("Ann", 1), make_damage_event("Ann", "Bob")]
    jobs.write_stored_matches(
        events(
            spark,
            with_match_id("again", *event_rows) + with_match_id("kept", *event_rows),
        ),
        lake,
        RUN_TIME,
    )
    unaffected_files = {
        path: fingerprint
        for path, fingerprint in get_file_fingerprints(root).items()
        if "/again/" not in path
    }
    service = make_recorded_service(
        spark,
        logs=[
            ("url/again", 200, [make_position_event("Cy", 2)]),
            ("url/unwritten", 200, event_rows),
        ],
    )

    jobs.replace_reissued_matches(
        create_manifests_df(spark, "again", "kept", "unwritten"),
        service,
        bronze,
        lake,
        RUN_TIME,
    )

    assert collect_sorted_rows(
        lake.read("player_positions"), "match_id", "player_name"
    ) == [("again", "Cy"), ("kept", "Ann")]
    assert collect_sorted_rows(lake.read("log_player_take_damage"), "match_id") == [
        ("kept",)
    ]
    assert unaffected_files.items() <= get_file_fingerprints(root).items()


def test_resume_processes_only_incomplete_matches(spark, lake, root):
    event_rows = [make_position_event("Ann", 1), make_damage_event("Ann", "Bob")]
    events_df = events(
        spark,
        [
            row
            for match_id in ("done", "half", "untouched")
            for row in with_match_id(match_id, *event_rows)
        ],
    )
    jobs.resume_silver_run(events_df.filter("match_id = 'done'"), lake, RUN_TIME)
    initial_files = get_file_fingerprints(root)
    jobs.write_stored_matches(
        events_df.filter("match_id = 'half'"),
        type(lake)(spark, str(root), POSITION_DATASETS),
        RUN_TIME,
    )

    assert collect_sorted_rows(
        jobs.resume_silver_run(events_df, lake, RUN_TIME), "match_id"
    ) == [("half",), ("untouched",)]

    for dataset in ("player_positions", "log_player_take_damage"):
        assert collect_sorted_rows(lake.read(dataset), "match_id") == [
            ("done",),
            ("half",),
            ("untouched",),
        ]
    final_files = get_file_fingerprints(root)
    assert initial_files.items() <= final_files.items()
    assert jobs.resume_silver_run(events_df, lake, RUN_TIME).count() == 0
    assert get_file_fingerprints(root) == final_files


def test_writes_one_object_per_match_and_dataset_without_key_columns(spark, root):
    lake = MatchLake(spark, str(root))
    jobs.write_stored_matches(
        events(spark, [make_position_event(name, 1) for name in "cab"]), lake, RUN_TIME
    )
    assert set(get_file_fingerprints(root / DAY_PARTITION_PATH)) == {
        f"m/{dataset}.parquet" for dataset in STANDARD
    }
    stored_table = pq.read_table(
        root / DAY_PARTITION_PATH / "m/player_positions.parquet"
    )
    assert stored_table.column_names == [
        column.name for column in STANDARD["player_positions"].columns
    ]
    assert sorted(stored_table["player_name"].to_pylist()) == list("abc")

    # Add a corrupt file for another match: reading match m must not open it.
    (root / DAY_PARTITION_PATH / "other").mkdir()
    (root / DAY_PARTITION_PATH / "other/player_positions.parquet").write_text(
        "not Parquet"
    )
    assert lake.read_match("player_positions", "2024-02-01", "m").count() == 3
    assert lake.read_match("game_state", "2024-02-01", "m").count() == 0
    with pytest.raises(MissingSourceError):
        lake.read_match("game_state", "2024-02-01", "other")


def test_path_unsafe_match_ids_round_trip(spark, root):
    match_ids = sorted(
        ["", " ", "..", "a/b", "a=b%20", "_hidden", "é", "x" * 300, "M", "m"]
    )
    lake = MatchLake(spark, str(root), POSITION_DATASETS)
    jobs.write_stored_matches(
        events(
            spark,
            [
                {**make_position_event("Ann", 1), "match_id": match_id}
                for match_id in match_ids
            ],
        ),
        lake,
        RUN_TIME,
    )
    assert (
        collect_sorted_rows(lake.read("player_positions"), "match_id")
        == collect_sorted_rows(lake.recount(), "match_id")
        == [*zip(match_ids)]
    )
    assert collect_sorted_rows(lake.list_objects(), "match_id", "row_count") == [
        (match_id, 1) for match_id in match_ids
    ]
    assert collect_sorted_rows(
        lake.read_match("player_positions", "2024-02-01", "a/b"), "match_id"
    ) == [("a/b",)]


def test_writes_one_object_per_dataset_regardless_of_match_size(spark, root):
    lake = MatchLake(
        spark,
        str(root),
        POSITION_DATASETS | {"log_vehicle_ride": STANDARD["log_vehicle_ride"]},
    )
    large_match_df = events(spark, [make_position_event("Ann", 1)]).withColumn(
        "event_seq", F.expr("explode(sequence(1L, 50000L))")
    )
    with session_options(spark, {"spark.sql.files.maxRecordsPerFile": "100"}):
        jobs.write_stored_matches(
            large_match_df.repartition(4).union(
                events(spark, [make_event("LogVehicleRide")])
            ),
            lake,
            RUN_TIME,
        )
    expected = [
        (f"{DAY_PARTITION_PATH}/m/log_vehicle_ride.parquet", 1),
        (f"{DAY_PARTITION_PATH}/m/player_positions.parquet", 50_000),
    ]
    assert (
        collect_sorted_rows(lake.list_objects(), "silver_path", "row_count") == expected
    )
    assert set(get_file_fingerprints(root)) - set(
        get_file_fingerprints(root, "records/**/*")
    ) == {path for path, _ in expected}
    report_df = compact_silver_files(lake, "player_positions", rows_per_file=1000)
    assert collect_sorted_rows(
        report_df, "match_count", "files_before", "files_after"
    ) == [(1, 1, 1)]

    jobs.write_stored_matches(
        events(spark, [make_position_event("Bob", 1)]), lake, RUN_TIME
    )
    assert collect_sorted_rows(lake.list_objects(), "dataset", "row_count") == [
        ("log_vehicle_ride", 0),
        ("player_positions", 1),
    ]


def test_read_uses_predicate_pushdown_and_column_pruning(spark, root, capsys):
    lake = MatchLake(spark, str(root), POSITION_DATASETS)
    jobs.write_stored_matches(
        events(spark, [make_position_event("Ann", 1), make_position_event("Bob", 9)]),
        lake,
        RUN_TIME,
    )
    filtered_df = (
        lake.read("player_positions")
        .filter("elapsed_time > 5")
        .select("match_id", "player_name")
    )
    filtered_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "GreaterThan(elapsed_time,5.0)" in plan
        and "struct<elapsed_time:double,player_name:string>" in plan
    )
    assert not re.search("Arrow|Python|Exchange", plan)
    assert collect_sorted_rows(filtered_df) == [("m", "Bob")]


def test_lake_supports_any_configured_filesystem(spark, remote_path, tmp_path):
    bronze_lake = BronzeLake(spark, remote_path)
    lake = MatchLake(spark, remote_path, POSITION_DATASETS)
    manifests_df = table(
        spark,
        "stored_manifests",
        [{"match_id": match_id, "telemetry_url": "url"} for match_id in ("_a", "b/c")],
    )
    log = json.dumps([make_position_event("Änn", 1)], ensure_ascii=False)
    jobs.build_silver_lake(
        manifests_df,
        events(spark, []),
        make_recorded_service(spark, logs=[("url", 200, log)]),
        bronze_lake,
        lake,
        RUN_TIME,
    )
    assert collect_sorted_rows(
        lake.read("player_positions"), "match_id", "player_name"
    ) == [("_a", "Änn"), ("b/c", "Änn")]
    assert (
        tmp_path / "bronze/telemetry/_a/telemetry.json"
    ).read_bytes() == log.encode()

    jobs.replace_reissued_matches(
        manifests_df,
        make_recorded_service(spark, logs=[("url", 200, "[]\n")]),
        bronze_lake,
        lake,
        RUN_TIME,
    )
    assert (tmp_path / "bronze/telemetry/_a/telemetry.json").read_bytes() == b"[]\n"
    assert (
        pq.read_table(
            tmp_path / DAY_PARTITION_PATH / "_a/player_positions.parquet"
        ).num_rows
        == 0
    )


def test_service_outage_preserves_saved_logs(spark, bronze, root):
    lake = MatchLake(spark, str(root), POSITION_DATASETS)
    manifests_df = create_manifests_df(spark, "m")
    healthy_service, unavailable_service = (
        make_recorded_service(
            spark, logs=[("url/m", status, [make_position_event("Ann", 1)])]
        )
        for status in (200, 503)
    )
    jobs.build_silver_lake(
        manifests_df, events(spark, []), healthy_service, bronze, lake, RUN_TIME
    )
    jobs.replace_reissued_matches(
        manifests_df, unavailable_service, bronze, lake, RUN_TIME
    )
    report_df = jobs.build_silver_lake(
        manifests_df, events(spark, []), unavailable_service, bronze, lake, RUN_TIME
    )
    assert collect_sorted_rows(report_df, "source", "row_count") == [("downloaded", 1)]


def test_datasets_can_share_source_events(spark, root):
    positions_dataset = STANDARD["player_positions"]
    lake = MatchLake(
        spark,
        str(root),
        POSITION_DATASETS
        | {
            "names": replace(
                positions_dataset, name="names", columns=positions_dataset.columns[1:2]
            )
        },
    )
    jobs.write_stored_matches(
        events(spark, [make_position_event("Ann", 1)]), lake, RUN_TIME
    )
    assert collect_sorted_rows(lake.read("names")) == [("m", "2024-02-01", "Ann")]
    assert lake.read("player_positions").count() == 1


def test_write_rejects_events_for_unlisted_match(spark, root):
    events_df = events(
        spark,
        [
            {**make_position_event("Ann", 1), "match_id": match_id}
            for match_id in "abcdefghijklmnop"
        ],
    )
    matches_df = events_df.filter("match_id < 'p'").selectExpr(
        "match_id", "'2024-02-01' AS ingest_date", "1L AS event_count"
    )
    lake = MatchLake(spark, str(root), POSITION_DATASETS)
    with pytest.raises(ValueError, match="Match p has events"):
        lake.write(events_df, matches_df)
    assert lake.ledger().count() == 0


def test_write_supports_multiple_ingest_dates(spark, lake):
    events_df = events(
        spark,
        [{**make_position_event("Ann", 1), "match_id": match_id} for match_id in "abb"],
    )
    match_rows = [("a", "2024-01-31", 1), ("b", "2024-02-01", 2)]
    lake.write(
        events_df,
        spark.createDataFrame(match_rows, ["match_id", "ingest_date", "event_count"]),
    )
    assert (
        collect_sorted_rows(
            lake.read("player_positions").groupBy("match_id", "ingest_date").count()
        )
        == match_rows
    )
    assert collect_sorted_rows(
        lake.read("player_positions", "2024-01-31"), "match_id"
    ) == [("a",)]
    assert lake.read("player_positions", "2024-02-02").count() == 0
    assert not set(lake.ledger("2024-01-31").inputFiles()) & set(
        lake.ledger("2024-02-01").inputFiles()
    )


def test_externally_written_lake_loads_into_serving_tables(spark, root, warehouse):
    (root / DAY_PARTITION_PATH / "007").mkdir(parents=True)
    # Tools that infer the schema store whole seconds as integers and may omit columns.
    external_table = pa.table(
        {
            "elapsed_time": [20],
            "player_name": ["Ann"],
            "location_x": [1.5],
            "zone": [["a"]],
        }
    )
    pq.write_table(
        external_table, root / DAY_PARTITION_PATH / "007/player_positions.parquet"
    )
    lake = MatchLake(spark, str(root), POSITION_DATASETS)
    assert collect_sorted_rows(
        lake.adopt_objects(), "match_id", "ingest_date", "row_count"
    ) == [("007", "2024-02-01", 1)]
    assert lake.adopt_objects().count() == lake.adopt_objects("2024-02-02").count() == 0
    load_serving_tables(lake, warehouse, RUN_TIME)
    serving_rows = collect_sorted_rows(
        warehouse.read("player_positions"),
        "match_id",
        "elapsed_time",
        "location_y",
        "zone",
    )
    assert serving_rows == [("007", 20.0, None, '["a"]')]


@pytest.fixture
def two_days(spark, root):
    lake = MatchLake(spark, str(root), POSITION_DATASETS)
    for run_time, match_ids in (
        (RUN_TIME - timedelta(days=1), "abcdef"),
        (RUN_TIME, "ax"),
    ):
        events_df = events(
            spark,
            [
                {**make_position_event("Ann", 1), "match_id": match_id}
                for match_id in match_ids * 2
            ],
        )
        jobs.write_stored_matches(events_df, lake, run_time)
    return lake


def test_compaction_preserves_rows_and_supersedes_source_objects(two_days, root):
    rows_before = collect_sorted_rows(two_days.read("player_positions"))

    report_df = compact_silver_files(two_days, "player_positions", before=RUN_TIME)

    assert collect_sorted_rows(report_df) == [("2024-01-31", 6, 12, 6, 1)]
    assert len(get_file_fingerprints(root / "silver/compacted", "*.parquet")) == 1
    # Corrupt the source object: it must not be read once the match is compacted.
    (
        root / "silver/silver_match_flow/2024-01-31/matches/a/player_positions.parquet"
    ).write_text("not Parquet")
    assert collect_sorted_rows(two_days.read("player_positions")) == rows_before
    assert collect_sorted_rows(
        compact_silver_files(two_days, "player_positions"), "ingest_date"
    ) == [("2024-02-01",)]
    assert compact_silver_files(two_days, "player_positions").count() == 0
    assert collect_sorted_rows(two_days.read("player_positions")) == rows_before


def test_rewritten_match_supersedes_compacted_rows(spark, two_days):
    compact_silver_files(two_days, "player_positions")
    jobs.write_stored_matches(
        events(spark, with_match_id("a", make_position_event("Bob", 1))),
        two_days,
        RUN_TIME,
    )
    expected = [("a", "Bob"), ("x", "Ann"), ("x", "Ann")]
    assert (
        collect_sorted_rows(
            two_days.read("player_positions", "2024-02-01"), "match_id", "player_name"
        )
        == expected
    )
    assert collect_sorted_rows(compact_silver_files(two_days, "player_positions")) == [
        ("2024-02-01", 1, 1, 1, 1)
    ]
    assert (
        collect_sorted_rows(
            two_days.read("player_positions", "2024-02-01"), "match_id", "player_name"
        )
        == expected
    )


def test_compaction_is_not_committed_on_row_count_mismatch(two_days, root):
    # Drop a row from one object without updating the ledger to force a row count mismatch.
    truncated_path = root / DAY_PARTITION_PATH / "x/player_positions.parquet"
    pq.write_table(pq.read_table(truncated_path).slice(1), truncated_path)
    rows_before = collect_sorted_rows(two_days.read("player_positions"))
    with pytest.raises(RowCountError):
        compact_silver_files(two_days, "player_positions")
    assert two_days.ledger().filter("copy IS NOT NULL").count() == 0
    assert collect_sorted_rows(two_days.read("player_positions")) == rows_before


@pytest.fixture
def only_tasks_touch_objects(monkeypatch):
    def fail_on_driver_access(*_):
        raise AssertionError("Objects were listed or renamed outside the tasks")

    monkeypatch.setattr(Folder, "load", fail_on_driver_access)
    monkeypatch.setattr(Folder, "publish", fail_on_driver_access)


@pytest.mark.usefixtures("only_tasks_touch_objects")
def test_tasks_replace_and_recount_matches_spanning_arrow_batches(spark, bronze, root):
    lake, row_counts = MatchLake(spark, str(root), POSITION_DATASETS), {
        f"m{n:02}": n % 7 for n in range(30)
    }
    event_rows = [
        row
        for match_id, n in row_counts.items()
        for row in with_match_id(
            match_id,
            make_damage_event("Ann", "Bob"),
            *[make_position_event(match_id, 1)] * n,
        )
    ]
    service = make_recorded_service(
        spark,
        logs=[("url/m06", 200, []), ("url/m07", 200, [make_position_event("m07", 2)])],
    )
    with session_options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        jobs.write_stored_matches(events(spark, event_rows), lake, RUN_TIME)
        jobs.replace_reissued_matches(
            create_manifests_df(spark, *row_counts), service, bronze, lake, RUN_TIME
        )
    row_counts |= {"m06": 0, "m07": 1}
    assert collect_sorted_rows(lake.recount(), "match_id", "row_count") == sorted(
        row_counts.items()
    )
    for match_id, n in row_counts.items():
        assert (
            pq.read_table(
                root / DAY_PARTITION_PATH / match_id / "player_positions.parquet"
            )["player_name"].to_pylist()
            == [match_id] * n
        )
    (root / DAY_PARTITION_PATH / "m01/player_positions.parquet").unlink()
    with pytest.raises(MissingSourceError, match="m01"):
        lake.recount()


@pytest.mark.usefixtures("only_tasks_touch_objects")
def test_tasks_resume_and_recount_interrupted_run(spark, root):
    lake = MatchLake(
        spark,
        str(root),
        POSITION_DATASETS
        | {"log_player_take_damage": STANDARD["log_player_take_damage"]},
    )
    events_df = events(
        spark,
        [
            make_position_event("Ann", 1),
            make_position_event("Ann", 2),
            make_damage_event("Ann", "Bob"),
        ],
    )
    jobs.write_stored_matches(
        events_df, MatchLake(spark, str(root), POSITION_DATASETS), RUN_TIME
    )
    assert collect_sorted_rows(
        jobs.resume_silver_run(events_df, lake, RUN_TIME), "match_id"
    ) == [("m",)]
    assert collect_sorted_rows(lake.recount(), "dataset", "row_count") == [
        ("log_player_take_damage", 1),
        ("player_positions", 2),
    ]


@pytest.mark.usefixtures("only_tasks_touch_objects")
def test_tasks_read_bronze_logs_during_build(spark, bronze, root):
    lake = MatchLake(spark, str(root), POSITION_DATASETS)
    manifests_df = create_manifests_df(spark, "a/b", "c")
    service = make_recorded_service(
        spark,
        logs=[("url/a/b", 200, [make_position_event("Änn", 1)]), ("url/c", 200, [])],
    )
    report_df = jobs.build_silver_lake(
        manifests_df, events(spark, []), service, bronze, lake, RUN_TIME
    )
    assert collect_sorted_rows(report_df, "match_id", "row_count") == [
        ("a/b", 1),
        ("c", 0),
    ]
    with pytest.raises(MissingSourceError, match="unsaved"):
        bronze.read_logs(create_manifests_df(spark, "c", "unsaved"))


def with_read_counter(df):
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_resume_counts_rows_and_finds_unlisted_matches_in_one_scan(spark, root):
    events_df, rows_read = with_read_counter(
        events(spark, [make_position_event("Ann", 1)])
    )
    jobs.resume_silver_run(
        events_df, MatchLake(spark, str(root), POSITION_DATASETS), RUN_TIME
    )
    # Three scans: find the pending matches, count their rows and write them.
    assert rows_read.value == 3


def test_only_large_objects_use_dictionary_encoding(spark, root):
    row_counts = {"small": 3, "large": 2000}
    events_df = events(
        spark,
        [
            row
            for match_id, n in row_counts.items()
            for row in with_match_id(match_id, *[make_position_event("Ann", 1)] * n)
        ],
    )
    jobs.write_stored_matches(
        events_df, MatchLake(spark, str(root), POSITION_DATASETS), RUN_TIME
    )
    for match_id, n in row_counts.items():
        parquet_file = pq.ParquetFile(
            root / DAY_PARTITION_PATH / match_id / "player_positions.parquet"
        )
        assert parquet_file.read()["player_name"].to_pylist() == ["Ann"] * n
        assert parquet_file.metadata.row_group(0).column(1).has_dictionary_page == (
            match_id == "large"
        )


def test_small_datasets_share_one_scan_in_large_build(spark, bronze, root, monkeypatch):
    monkeypatch.setattr(
        "matchlake.storage.match_lake._MIN_SIFTED_ROWS", 40, raising=False
    )
    rare_events = [
        make_damage_event("Ann", "Bob"),
        make_event("LogItemDrop", item={"category": "Use"}),
        make_event("LogItemDrop"),
    ]
    events_df = events(spark, [make_position_event("Ann", 1)] * 60 + rare_events)
    lake = MatchLake(spark, str(root))
    stored_df, rows_read = with_read_counter(events_df)
    jobs.build_silver_lake(
        create_manifests_df(spark, "m"),
        stored_df,
        make_recorded_service(spark),
        bronze,
        lake,
        RUN_TIME,
    )
    # Four scans: two for counts, one for positions and one shared by all other datasets.
    assert rows_read.value == 4 * events_df.count()
    for name, dataset in STANDARD.items():
        expected = to_silver_rows(events_df, dataset, keys=[]).toArrow().to_pylist()
        actual = pq.read_table(
            root / DAY_PARTITION_PATH / f"m/{name}.parquet"
        ).to_pylist()
        assert sorted(map(repr, actual)) == sorted(map(repr, expected))


def assert_lake_matches_events(lake, events_df):
    row_counts = dict(
        collect_sorted_rows(lake.ledger().groupBy("dataset").sum("row_count"))
    )
    for name, dataset in lake.datasets.items():
        expected = collect_sorted_rows(
            to_silver_rows(events_df, dataset, keys=["match_id"])
        )
        assert collect_sorted_rows(lake.read(name).drop("ingest_date")) == expected
        assert row_counts.get(name, 0) == len(expected)


def test_small_datasets_share_one_scan_in_packed_lake(spark, bronze, root):
    duplicate_event = {**make_damage_event(None, "Bob"), "event_seq": 99}
    edge_case_events = [
        duplicate_event,
        duplicate_event,
        make_event("LogItemDrop", item={"category": ""}),
        {"_T": "LogItemDrop"},
        make_event(None),
        make_event(""),
    ]
    events_df = events(spark, [make_position_event("Ann", 1)] * 20 + edge_case_events)
    lake = PackedLake(spark, str(root))
    stored_df, rows_read = with_read_counter(events_df)
    jobs.build_silver_lake(
        create_manifests_df(spark, "m"),
        stored_df,
        make_recorded_service(spark),
        bronze,
        lake,
        RUN_TIME,
    )
    assert_lake_matches_events(lake, events_df)
    # Four scans: two for counts, one for positions and one shared by all other datasets.
    assert rows_read.value == 4 * events_df.count()


def test_small_packed_datasets_support_unusual_or_shared_tags_and_multiple_dates(
    spark, root
):
    tags = {
        "usual": "LogPlayerPosition",
        "blank": "",
        "slashed": "a/b=%",
        "again": "a/b=%",
        "absent": "LogNever",
    }
    datasets = {
        name: replace(STANDARD["player_positions"], name=name, tag=tag)
        for name, tag in tags.items()
    }
    event_rows = [make_position_event("Ann", 1)] * 20 + [
        {**make_position_event(None, 2), "_T": tag} for tag in ("", "a/b=%", None)
    ]
    events_df = events(
        spark, with_match_id("a", *event_rows) + with_match_id("b", *event_rows)
    )
    lake = PackedLake(spark, str(root), datasets)
    match_rows = [("a", "2024-01-30"), ("b", "2024-01-31")]
    lake.write(
        events_df,
        spark.createDataFrame(match_rows, ["match_id", "ingest_date"]).withColumn(
            "event_count", F.lit(23)
        ),
    )
    assert_lake_matches_events(lake, events_df)
    assert (
        collect_sorted_rows(lake.read("blank"), "match_id", "ingest_date") == match_rows
    )


@pytest.mark.parametrize("rows", [[], [make_event("LogWave")]])
def test_packed_write_without_matching_rows_creates_empty_datasets(spark, root, rows):
    lake = PackedLake(spark, str(root))
    jobs.write_stored_matches(events(spark, rows), lake, RUN_TIME)
    assert_lake_matches_events(lake, events(spark, rows))
    assert lake.finished_matches().count() == len(rows)
