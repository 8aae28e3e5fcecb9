import json
import math
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from matchlake.datasets import STANDARD, TRANSFORMS, load_datasets
from matchlake.errors import MissingSourceError
from matchlake.functions.paths import silver_path_of
from matchlake.operators.events import extract_kill_events
from matchlake.operators.serving import conform_columns, serve_events, to_serving_rows
from matchlake.plans.bronze import MANIFEST_TABLE
from matchlake.plans.ingest import ingest_samples_to_serving
from matchlake.plans.maintenance import audit_serving_tables
from matchlake.plans.serving import (
    load_configured_datasets,
    load_serving_tables,
    serve_match_lake,
)
from matchlake.plans.silver import write_stored_matches
from matchlake.session import session_options
from matchlake.storage.match_lake import MatchLake
from matchlake.storage.silver import PackedLake
from tests.support import (
    RUN_TIME,
    START_TIME,
    create_responses_df,
    make_asset,
    make_event,
    events,
    make_damage_event,
    make_player,
    make_position_event,
    make_recorded_service,
    collect_sorted_rows,
    sample,
    table,
)

TWO_DATASETS = {
    name: STANDARD[name] for name in ("player_positions", "log_player_take_damage")
}


def test_serve_events_converts_nan_to_null_and_keeps_infinity_and_empty_events(spark):
    rows = [
        make_position_event(" Ann ", 1, math.nan, math.inf, zone=["é", None]),
        make_event("LogPlayerPosition"),
        make_damage_event(None, "Bob"),
    ]
    events_df = events(
        spark, [*rows, make_event("LogPlayerPosition "), make_event(None)]
    )
    assert collect_sorted_rows(
        serve_events(events_df, STANDARD["player_positions"], RUN_TIME)
    ) == [
        ("m", "2024-02-01", None, None, None, None, None, None, RUN_TIME),
        (
            "m",
            "2024-02-01",
            1.0,
            " Ann ",
            None,
            math.inf,
            0.0,
            '["\\u00e9", null]',
            RUN_TIME,
        ),
    ]
    damage_df = serve_events(events_df, STANDARD["log_player_take_damage"], RUN_TIME)
    assert collect_sorted_rows(
        damage_df, "ingested_at", "attacker_name", "victim_name"
    ) == [(START_TIME, None, "Bob")]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_conform_columns_rejects_overflow_and_missing_columns(spark, ansi):
    with session_options(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(Exception, match="2147483648 does not fit id int"):
            conform_columns(spark.range(2**31 - 1, 2**31 + 1), {"id": "int"}).collect()
        with pytest.raises(ValueError, match="absent"):
            conform_columns(spark.range(1), {"absent": "int"})


def test_extract_kill_events_omits_fields_missing_from_input(spark):
    events_df = events(
        spark, [make_event("LogPlayerKill", victim=make_player("Bob"))]
    ).drop("killer")
    assert extract_kill_events(events_df).columns == [
        "match_id",
        "event_seq",
        "victim_name",
        "damage_type_category",
    ]


@pytest.mark.parametrize("layout", [MatchLake, PackedLake])
def test_failed_load_leaves_tables_unchanged_and_retry_adds_no_duplicates(
    spark, tmp_path, any_warehouse, layout
):
    lake = layout(spark, str(tmp_path / "lake"), TWO_DATASETS)

    def read_ingest_dates():
        return [
            collect_sorted_rows(any_warehouse.read(name), "ingest_date")
            for name in TWO_DATASETS
        ]

    def load_events(rows, run_time=RUN_TIME):
        write_stored_matches(events(spark, rows), lake, run_time)
        return load_serving_tables(lake, any_warehouse, run_time)

    load_events([make_position_event("Ann", 1)], RUN_TIME - timedelta(days=1))
    assert load_events(
        [make_position_event("Ann", 1), make_damage_event("Ann", "Bob")]
    ) == {"player_positions": 1, "log_player_take_damage": 1}
    dates_before_failure = read_ingest_dates()
    with pytest.raises(Exception, match="does not fit victim_team_id"):
        load_events(
            [make_position_event("Ann", 1)] * 5
            + [
                {
                    **make_damage_event("Ann", "Bob"),
                    "victim": make_player("Bob", team=2**40),
                }
            ]
        )
    assert read_ingest_dates() == dates_before_failure

    load_events([make_position_event("Ann", 1)] * 2)
    assert read_ingest_dates() == [
        [("2024-01-31",), ("2024-02-01",), ("2024-02-01",)],
        [],
    ]
    load_serving_tables(lake, any_warehouse, RUN_TIME, append=True)
    assert len(read_ingest_dates()[0]) == 5


@pytest.mark.parametrize("layout", [MatchLake, PackedLake])
def test_load_raises_on_missing_source(spark, tmp_path, warehouse, layout):
    root = str(tmp_path / "lake")
    with pytest.raises(MissingSourceError):
        load_serving_tables(layout(spark, root), warehouse, RUN_TIME)
    write_stored_matches(
        events(spark, [make_position_event("Ann", 1)]),
        layout(spark, root, TWO_DATASETS),
        RUN_TIME,
    )
    with pytest.raises(MissingSourceError, match="of match m"):
        load_serving_tables(layout(spark, root), warehouse, RUN_TIME)
    with pytest.raises(MissingSourceError, match="2024-02-02"):
        load_serving_tables(
            layout(spark, root, TWO_DATASETS), warehouse, RUN_TIME + timedelta(days=1)
        )
    assert not warehouse.exists("player_positions")


def load_test_datasets(tmp_path, source="character.zone", transforms=()):
    columns = [{"name": "zone", "source": source, "type": "string"}]
    steps = [{"name": name, "columns": ["zone"]} for name in transforms]
    path = tmp_path / "datasets.json"
    dataset_config = {
        "name": "waves",
        "tag": "LogWave",
        "columns": columns,
        "transforms": steps,
    }
    path.write_text(json.dumps({"datasets": [dataset_config]}))
    return load_datasets(str(path))


def test_configured_transforms_run_in_order(spark, tmp_path, warehouse, monkeypatch):
    monkeypatch.setitem(
        TRANSFORMS,
        "shout",
        lambda df, _: df.selectExpr("* EXCEPT (zone)", "upper(zone) AS zone"),
    )
    datasets = load_test_datasets(
        tmp_path, transforms=["normalize_zone", "shout", "normalize_zone"]
    )
    events_df = events(spark, [make_event("LogWave", character={"zone": ["a", "b"]})])
    for _ in range(2):
        assert load_configured_datasets(events_df, datasets, warehouse, RUN_TIME) == {
            "waves": 1
        }
        assert collect_sorted_rows(warehouse.read("waves")) == [
            ("m", "2024-02-01", '["A", "B"]', RUN_TIME)
        ]


def test_invalid_config_fails_before_writing(spark, tmp_path, warehouse):
    with pytest.raises(MissingSourceError):
        load_datasets(str(tmp_path / "absent.json"))
    with pytest.raises(ValueError, match="No transform is named 'polish'"):
        load_test_datasets(tmp_path, transforms=["polish"])
    with pytest.raises(ValueError, match="plain name"):
        load_test_datasets(tmp_path, source="reflect('x')")
    with pytest.raises(AnalysisException):
        load_configured_datasets(
            events(spark, []),
            load_test_datasets(tmp_path, source="character.mood"),
            warehouse,
            RUN_TIME,
        )
    assert not warehouse.exists("waves")


def test_end_to_end_ingestion_is_idempotent(spark, tmp_path, bronze, any_warehouse):
    lake = MatchLake(spark, str(tmp_path / "lake"))
    service = make_recorded_service(
        spark,
        [
            (key, 200, {"included": [make_asset(f"url/{key}")]})
            for key in ("m", "new", "lost")
        ]
        + [("bare", 200, {})],
        [
            (
                "url/new",
                200,
                [
                    make_position_event("Bob", 2),
                    make_damage_event("Bob", "Cy"),
                    make_event("LogWave"),
                ],
            )
        ],
    )
    samples_df = create_responses_df(
        spark, "sample_responses", [("steam", 200, sample("m", "new", "lost", "bare"))]
    )
    stored_events_df = events(spark, [make_position_event("Ann", 1)])
    snapshots = []
    for action in ("inserted", "updated"):
        report_df = ingest_samples_to_serving(
            samples_df, stored_events_df, service, bronze, lake, any_warehouse, RUN_TIME
        )
        assert collect_sorted_rows(
            report_df, "match_id", "manifest_action", "source", "served_rows"
        ) == [
            ("lost", action, "failed", 0),
            ("m", action, "stored", 1),
            ("new", action, "downloaded", 2),
        ]
        snapshots.append(
            [
                collect_sorted_rows(any_warehouse.read(name))
                for name in (MANIFEST_TABLE, *STANDARD)
            ]
        )
    assert snapshots[0] == snapshots[1]
    assert ("bare", "no_url") in collect_sorted_rows(
        bronze.records.read("manifest_outcomes"), "match_id", "outcome"
    )
    assert ("lost", "no_answer") in collect_sorted_rows(
        bronze.records.read("log_downloads"), "match_id", "outcome"
    )


def test_match_is_served_once_when_reingested_next_day_during_outage(
    spark, tmp_path, bronze, warehouse
):
    lake = MatchLake(spark, str(tmp_path / "lake"), TWO_DATASETS)
    empty_events_df = events(spark, [])

    def ingest(match_ids, available_ids, day_offset):
        status = {key: 200 if key in available_ids else 503 for key in match_ids}
        documents = [
            (key, status[key], {"included": [make_asset(key)]}) for key in match_ids
        ]
        service = make_recorded_service(
            spark,
            documents,
            [(key, status[key], [make_position_event("Ann", 1)]) for key in match_ids],
        )
        samples_df = create_responses_df(
            spark, "sample_responses", [("steam", 200, sample(*match_ids))]
        )
        report_df = ingest_samples_to_serving(
            samples_df,
            empty_events_df,
            service,
            bronze,
            lake,
            warehouse,
            RUN_TIME + timedelta(day_offset),
        )
        return collect_sorted_rows(report_df, "match_id", "ingest_date", "served_rows")

    assert ingest("a", available_ids="a", day_offset=0) == [("a", "2024-02-01", 1)]
    assert ingest("ab", available_ids="b", day_offset=1) == [
        ("a", "2024-02-01", 1),
        ("b", "2024-02-02", 1),
    ]
    for name in ("player_positions", MANIFEST_TABLE):
        assert collect_sorted_rows(warehouse.read(name), "match_id", "ingest_date") == [
            ("a", "2024-02-01"),
            ("b", "2024-02-02"),
        ]
    assert (
        collect_sorted_rows(bronze.records.read("manifest_outcomes"), "outcome")
        == [("written",)] * 2
    )
    assert collect_sorted_rows(
        bronze.records.read("match_documents"), "match_id", "outcome"
    ) == [("a", "ok"), ("b", "ok")]


def test_serve_match_lake_uses_manifest_dates_and_reports_missing_sources(
    spark, tmp_path, any_warehouse
):
    ingest_dates = {
        "007": "2024-01-30",
        "a/b": "odd date",
        "undated": None,
        "half": "2024-01-30",
        "absent": "2024-01-30",
    }
    lake = MatchLake(spark, str(tmp_path / "lake"), TWO_DATASETS)
    partial_lake = MatchLake(
        spark,
        str(tmp_path / "lake"),
        {"player_positions": STANDARD["player_positions"]},
    )
    for target_lake, match_ids in (
        (lake, ["007", "a/b", "undated"]),
        (partial_lake, ["half"]),
    ):
        matches = [(key, ingest_dates[key] or "2024-02-01", 1) for key in match_ids]
        events_df = events(
            spark,
            [{**make_position_event("Ann", 1), "match_id": key} for key in match_ids],
        )
        target_lake.write(
            events_df,
            spark.createDataFrame(matches, ["match_id", "ingest_date", "event_count"]),
        )
    manifests_df = table(
        spark,
        "stored_manifests",
        [{"match_id": key, "ingest_date": day} for key, day in ingest_dates.items()],
    )
    for _ in range(2):
        report_df = serve_match_lake(manifests_df, lake, any_warehouse, RUN_TIME)
    assert collect_sorted_rows(
        report_df.filter("dataset = 'player_positions'").drop("dataset")
    ) == [
        ("007", "2024-01-30", "loaded", 1, RUN_TIME),
        ("a/b", "odd date", "loaded", 1, RUN_TIME),
        ("absent", "2024-01-30", "missing_source", 0, None),
        ("half", "2024-01-30", "missing_source", 0, None),
        ("undated", "2024-02-01", "loaded", 1, RUN_TIME),
    ]


def test_audit_detects_row_count_mismatches_between_lake_and_warehouse(
    spark, tmp_path, warehouse
):
    def create_positions_df(*match_ids):
        return events(
            spark,
            [{**make_position_event("Ann", 1), "match_id": key} for key in match_ids],
        )

    lake = PackedLake(spark, str(tmp_path / "lake"), TWO_DATASETS)
    write_stored_matches(create_positions_df("same", "grown"), lake, RUN_TIME)
    load_serving_tables(lake, warehouse, RUN_TIME)
    write_stored_matches(create_positions_df("grown", "grown", "later"), lake, RUN_TIME)
    load_configured_datasets(
        create_positions_df("stray"), TWO_DATASETS, warehouse, RUN_TIME
    )

    audit_df = audit_serving_tables(lake, warehouse)

    assert collect_sorted_rows(
        audit_df.filter("dataset = 'player_positions'"),
        "match_id",
        "lake_rows",
        "served_rows",
        "verdict",
    ) == [
        ("grown", 2, 1, "different"),
        ("later", 1, 0, "unloaded"),
        ("same", 1, 1, "equal"),
        ("stray", None, 1, "orphaned"),
    ]
    assert (
        collect_sorted_rows(audit_df.filter("dataset <> 'player_positions'"), "verdict")
        == [("equal",)] * 3
    )


def test_serving_lists_only_large_files_individually(
    spark, tmp_path, warehouse, monkeypatch
):
    lake = MatchLake(spark, str(tmp_path / "lake"), TWO_DATASETS)
    event_counts = {"a/b": 2, "foreign": 1, "large": 2000}
    rows = [
        {**make_position_event("Änn", n, zone=["a", None]), "match_id": key}
        for key in event_counts
        for n in range(event_counts[key])
    ]
    write_stored_matches(events(spark, rows), lake, RUN_TIME)
    mismatched_schema_path = (
        tmp_path / "lake" / silver_path_of("2024-02-01", "foreign", "player_positions")
    )
    pq.write_table(
        pa.table({"Player_Name": ["Bob"], "unknown": [1]}), mismatched_schema_path
    )
    expected = collect_sorted_rows(
        to_serving_rows(
            lake.read("player_positions"), STANDARD["player_positions"], RUN_TIME
        )
    )
    listed_paths, original_load = [], lake.folder.load
    monkeypatch.setattr(
        lake.folder,
        "load",
        lambda reader, names: listed_paths.extend(names)
        or original_load(reader, names),
    )
    monkeypatch.setattr(
        "matchlake.storage.match_lake._MAX_FETCHED_BYTES", 8000, raising=False
    )

    serve_match_lake(
        table(spark, "stored_manifests", [{"match_id": key} for key in event_counts]),
        lake,
        warehouse,
        RUN_TIME,
    )

    assert listed_paths == [silver_path_of("2024-02-01", "large", "player_positions")]
    assert (
        collect_sorted_rows(warehouse.read("player_positions")) == expected
        and len(expected) == 2003
    )
