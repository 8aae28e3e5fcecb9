"""Test streaming jobs with late and duplicate input, restarting from the checkpoint between batches."""

import json
import math
from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from matchlake.session import session_options
from matchlake.sources.schemas import TABLES
from matchlake.storage import mounted
from matchlake.storage.match_lake import MatchLake
from matchlake.storage.silver import PackedLake
from matchlake.storage.warehouse import ParquetWarehouse
from matchlake.streaming import copies, feeds, ingestion, live
from tests.support import (
    RUN_TIME,
    START_TIME,
    make_event,
    make_damage_event,
    make_player,
    make_position_event,
    collect_sorted_rows,
    table,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to the streaming source, then restart the job and process all available input."""

    def run(job, rows, table_name="telemetry_events"):
        feed_path = str(tmp_path / "feed")
        if rows:
            table(spark, table_name, rows).write.mode("append").parquet(feed_path)
        feeds.run_available_now(
            spark,
            job(feeds.read_feed(spark, feed_path, TABLES[table_name])),
            str(tmp_path / "checkpoint"),
        )

    return run


@pytest.fixture
def deliver_with_crash(deliver, warehouse, monkeypatch):
    """Like `deliver`, but fail between publishing and committing the checkpoint, so the batch is replayed."""

    def run(job, rows, table_name="telemetry_events"):
        original_publish = warehouse.publish

        def publish_then_fail(changes):
            original_publish(changes)
            raise RuntimeError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(warehouse, "publish", publish_then_fail)
            deliver(job, rows, table_name)
        deliver(job, [], table_name)

    return run


def with_event_keys(event_seq, row):
    return {"match_id": "m", "event_seq": event_seq, **row}


def make_attack_event(event_seq, offset_seconds, weapon="rifle"):
    attack_event = make_event(
        "LogPlayerAttack",
        offset_seconds,
        attackId=1,
        attacker=make_player("Ann"),
        weapon={"itemId": weapon},
    )
    return with_event_keys(event_seq, attack_event)


@pytest.mark.parametrize("files", [1, 6])
def test_replay_emits_each_row_once_across_batches(spark, tmp_path, files):
    source_df = spark.range(0, 50, 1, files)
    batches = []
    source_df.write.parquet(str(tmp_path / "table"))
    stream_df = feeds.replay_table(
        spark, str(tmp_path / "table"), source_df.schema, str(tmp_path / "spare")
    )
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(collect_sorted_rows(batch_df))
    )
    feeds.run_available_now(spark, writer, str(tmp_path / "checkpoint"))
    assert len(batches) == 3 and sorted(sum(batches, [])) == collect_sorted_rows(
        source_df
    )
    assert (tmp_path / "spare").exists() == (files == 1)


def test_deduplicates_within_partition_before_shuffle(spark):
    other_events = [
        with_event_keys(2, {}),
        {**make_attack_event(1, 0), "match_id": "other"},
    ]
    events_df = table(
        spark, "telemetry_events", [make_attack_event(1, 0)] * 500 + other_events
    ).coalesce(1)
    assert collect_sorted_rows(
        copies.drop_local_duplicates(events_df)
    ) == collect_sorted_rows(events_df.distinct())


def test_events_are_written_once_despite_late_duplicates(spark, deliver, tmp_path):
    output_path = tmp_path / "events"
    first_event = with_event_keys(1, make_event("LogWave"))
    invalid_time_event = with_event_keys(2, {"_D": "pending"})
    for rows in (
        [first_event, first_event],
        [invalid_time_event, with_event_keys(3, make_event("LogWave"))],
        [first_event, invalid_time_event],
    ):
        deliver(
            lambda stream_df: ingestion.write_deduplicated_events(
                stream_df, str(output_path)
            ),
            rows,
        )
    actual = collect_sorted_rows(
        spark.read.parquet(str(output_path)), "event_seq", "event_date"
    )
    assert actual == [(1, date(2024, 1, 5)), (2, None), (3, date(2024, 1, 5))]
    assert (output_path / "event_date=2024-01-05").is_dir()


def test_attacks_join_hits_regardless_of_arrival_order(spark, deliver, tmp_path):
    hits = [
        with_event_keys(
            10 + n, make_damage_event("Ann", "Bob", offset_seconds, attackId=1)
        )
        for n, offset_seconds in enumerate([2.999, 3, 8, 8.001])
    ]
    for rows in (
        hits[:2],
        [make_attack_event(1, 3), hits[1]],
        [make_attack_event(1, 3), *hits[2:]],
    ):
        deliver(
            lambda stream_df: live.write_attack_hits(stream_df, str(tmp_path / "hits")),
            rows,
        )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "hits")), "attack_seq", "damage_seq"
    ) == [(1, 11), (1, 12)]


def test_player_state_ignores_stale_positions_and_duplicate_kills(
    deliver, deliver_with_crash, warehouse
):
    def job(stream_df):
        return live.player_state(stream_df, warehouse)

    kill_event = with_event_keys(
        3,
        make_event("LogPlayerKill", killer={"name": "Ann"}, victim=make_player("Bob")),
    )
    self_kill_event = with_event_keys(
        4,
        make_event("LogPlayerKill", killer={"name": "Bob"}, victim=make_player("Bob")),
    )
    deliver(job, [with_event_keys(2, make_position_event("Ann", 40, 2)), kill_event])
    kill_death_counts = collect_sorted_rows(
        warehouse.read(live.PLAYER_STATE), "player_name", "kills", "deaths"
    )
    assert kill_death_counts == [("Ann", 1, 0), ("Bob", 0, 1)]
    deliver_with_crash(
        job,
        [
            with_event_keys(9, make_position_event("Ann", 20, 1)),
            kill_event,
            self_kill_event,
        ],
    )
    state = collect_sorted_rows(
        warehouse.read(live.PLAYER_STATE),
        "player_name",
        "location_x",
        "kills",
        "deaths",
    )
    assert state == [("Ann", 2.0, 1, 0), ("Bob", None, 0, 2)]


def test_small_player_state_batch_writes_one_file_per_bucket(
    deliver, tmp_path, warehouse
):
    rows = [
        {**with_event_keys(n, make_position_event(f"p{n}", 1)), "match_id": f"m{n % 5}"}
        for n in range(200)
    ]
    deliver(partial(live.player_state, warehouse=warehouse), rows)
    bucket_dirs = [
        file.parent
        for file in (tmp_path / "warehouse" / live.PLAYER_STATE).rglob("*.parquet")
    ]
    assert warehouse.read(live.PLAYER_STATE).count() == len(rows)
    assert len(bucket_dirs) == len(set(bucket_dirs)) > 1


def test_player_state_handles_empty_batches_and_incomplete_rows(deliver, warehouse):
    job = partial(live.player_state, warehouse=warehouse)
    deliver(
        job,
        [
            with_event_keys(1, make_event("LogWave")),
            with_event_keys(2, make_position_event(None, 1)),
        ],
    )
    assert collect_sorted_rows(warehouse.read(live.PLAYER_STATE)) == []
    no_killer_event = with_event_keys(
        3, make_event("LogPlayerKill", victim=make_player(""))
    )
    null_time_event = with_event_keys(
        4, {**make_position_event("Bob", 1), "elapsedTime": None}
    )
    deliver(
        job,
        [
            no_killer_event,
            no_killer_event,
            null_time_event,
            with_event_keys(6, make_position_event("Ann", 5, math.nan, 2)),
            with_event_keys(5, make_position_event("Ann", 5, 1)),
        ],
    )
    deliver(job, [no_killer_event])
    assert collect_sorted_rows(warehouse.read(live.PLAYER_STATE)) == [
        ("m", "", None, None, None, None, 0, 1),
        ("m", "Ann", 5.0, None, 2.0, None, 0, 0),
        ("m", "Bob", None, None, None, None, 0, 0),
    ]


def test_late_attack_merges_stored_sessions(deliver, deliver_with_crash, warehouse):
    def job(stream_df):
        return live.combat_sessions(stream_df, warehouse)

    def read_sessions():
        rows = collect_sorted_rows(
            warehouse.read(live.COMBAT_SESSIONS),
            "started_at",
            "ended_at",
            "attacks",
            "weapons",
        )
        return [
            (
                *((timestamp - START_TIME).total_seconds() for timestamp in row[:2]),
                *row[2:],
            )
            for row in rows
        ]

    deliver(
        job,
        [
            make_attack_event(1, 0),
            make_attack_event(2, 30, "pistol"),
            make_attack_event(3, 45.001, None),
        ],
    )
    assert read_sessions() == [(0, 0, 1, 1), (30, 30, 1, 1), (45.001, 45.001, 1, 0)]
    deliver_with_crash(job, [make_attack_event(4, 15), make_attack_event(1, 0)])
    assert read_sessions() == [(0, 30, 3, 2), (45.001, 45.001, 1, 0)]
    deliver(job, [make_attack_event(4, 15), make_attack_event(5, -15)])
    assert read_sessions() == [(-15, 30, 4, 2), (45.001, 45.001, 1, 0)]


def test_late_events_are_counted_exactly_once_per_window(
    spark, deliver, deliver_with_crash, warehouse
):
    def job(stream_df):
        return live.map_event_rates(
            stream_df, table(spark, "stored_manifests", []), warehouse
        )

    deliver(job, [make_attack_event(1, 300), with_event_keys(2, {"_D": "pending"})])
    deliver_with_crash(job, [with_event_keys(3, make_event("LogPlayerKill", 299.999))])
    windows = collect_sorted_rows(
        warehouse.read(live.MAP_EVENT_RATES),
        "map_name",
        "window_start",
        "attacks",
        "kills",
    )
    expected_by_minute = [(-5, 0, 1), (0, 1, 1), (5, 1, 0)]
    assert windows == [
        (None, START_TIME + timedelta(minutes=minute), *counts)
        for minute, *counts in expected_by_minute
    ]


def test_manifest_upsert_keeps_highest_valid_file_id_regardless_of_arrival_order(
    spark, deliver, deliver_with_crash, warehouse
):
    stored_manifests = [
        {"match_id": match_id, "telemetry_url": "stored", "map_name": "isle"}
        for match_id in ("kept", "m")
    ]

    def job(stream_df):
        return ingestion.manifest_upsert(
            stream_df, table(spark, "stored_manifests", stored_manifests), warehouse
        )

    def make_manifest_file(file_id, url):
        return {
            "file_id": file_id,
            "written_at": START_TIME,
            "body": json.dumps({"match_id": "m", "telemetry_url": url}),
        }

    deliver(job, [make_manifest_file(5, "newer")], "manifest_files")
    deliver_with_crash(
        job,
        [make_manifest_file(2, "older"), make_manifest_file(9, "")],
        "manifest_files",
    )
    current_df = warehouse.read(ingestion.LIVE_MANIFESTS).drop("batch_id")
    assert collect_sorted_rows(current_df) == [
        ("kept", "stored", "isle", None, None, None, 0),
        ("m", "newer", None, None, "2024-01-05", 5, 2),
    ]
    rejected_df = warehouse.read(ingestion.REJECTED_MANIFESTS)
    assert collect_sorted_rows(rejected_df, "file_id", "reject_reason") == [
        (9, "no_telemetry_url")
    ]


@pytest.mark.parametrize(
    "name",
    [live.MAP_EVENT_RATES, live.COMBAT_SESSIONS, live.PLAYER_STATE, "live_manifests"],
)
def test_small_batch_does_not_read_or_rewrite_other_partitions(
    spark, deliver, tmp_path, name
):
    warehouse = ParquetWarehouse(spark, str(tmp_path / "out"), max_loads=1)
    manifests_df = table(spark, "stored_manifests", [])
    job = {
        live.MAP_EVENT_RATES: partial(
            live.map_event_rates, manifests=manifests_df, warehouse=warehouse
        ),
        live.COMBAT_SESSIONS: partial(live.combat_sessions, warehouse=warehouse),
        live.PLAYER_STATE: partial(live.player_state, warehouse=warehouse),
        ingestion.LIVE_MANIFESTS: partial(
            ingestion.manifest_upsert, stored=manifests_df, warehouse=warehouse
        ),
    }[name]

    def deliver_match(match_id, day):
        if name == ingestion.LIVE_MANIFESTS:
            body = json.dumps({"match_id": match_id, "telemetry_url": "url"})
            deliver(
                job,
                [{"file_id": day, "written_at": START_TIME, "body": body}],
                "manifest_files",
            )
        else:
            rows = make_attack_event(1, day * 86_400), with_event_keys(
                2, make_position_event("a", day * 86_400)
            )
            deliver(job, [{**row, "match_id": match_id} for row in rows])

    deliver_match("old", day=0)
    (old_file,) = (tmp_path / "out" / name).rglob("*.parquet")
    original_bytes = old_file.read_bytes()
    row_count = warehouse.read(name).count()
    # Corrupt the existing file: the next batch must not open it.
    old_file.write_bytes(bytes(len(original_bytes)))
    deliver_match("new", day=9)
    old_file.write_bytes(original_bytes)
    assert old_file.as_uri().replace("%3D", "=") in warehouse.read(name).inputFiles()
    assert warehouse.read(name).count() == 2 * row_count


def test_sessions_merge_across_midnight(deliver, warehouse):
    seconds_to_midnight = 14 * 3600
    for event_seq, offset_seconds in enumerate([-10, 5, 20]):
        deliver(
            partial(live.combat_sessions, warehouse=warehouse),
            [make_attack_event(event_seq, seconds_to_midnight + offset_seconds)],
        )
    assert collect_sorted_rows(warehouse.read(live.COMBAT_SESSIONS), "attacks") == [
        (3,)
    ]


@pytest.mark.parametrize("layout", [MatchLake, PackedLake])
def test_only_newer_valid_download_replaces_match(spark, deliver, tmp_path, layout):
    lake = layout(spark, str(tmp_path / "lake"))
    manifests_df = table(
        spark,
        "stored_manifests",
        [{"match_id": match_id, "telemetry_url": "url"} for match_id in "ab"],
    )

    def make_response(download_id, log, url="url", status=200):
        return {
            "download_id": download_id,
            "telemetry_url": url,
            "status": status,
            "body": json.dumps(log),
        }

    batches = [
        [
            make_response(
                2, [make_position_event("Ann", 1), make_damage_event("Ann", "Bob")]
            )
        ],
        [
            make_response(5, [make_position_event("Cy", 1)]),
            make_response(6, {}),
            make_response(7, [], status=None),
            make_response(8, [], url="stray"),
        ],
        [make_response(1, [make_position_event("Old", 1)])],
    ]
    for day_offset, rows in enumerate(batches):
        job = partial(
            ingestion.silver_fanout,
            manifests=manifests_df,
            silver=lake,
            run_time=RUN_TIME + timedelta(day_offset),
        )
        deliver(job, rows, "telemetry_responses")
    positions = collect_sorted_rows(
        lake.read("player_positions"), "match_id", "ingest_date", "player_name"
    )
    assert positions == [("a", "2024-02-01", "Cy"), ("b", "2024-02-01", "Cy")]
    assert lake.read("log_player_take_damage").count() == 0
    rejected_rows = collect_sorted_rows(
        lake.tables.read(ingestion.REJECTED_DOWNLOADS), "download_id", "reason"
    )
    assert rejected_rows == [(6, "broken"), (7, "failed"), (8, "no_manifest")]


def test_batch_does_not_list_or_rename_objects_on_driver(
    spark, deliver, tmp_path, monkeypatch
):
    lake = MatchLake(spark, str(tmp_path / "lake"))
    for method in ("load", "publish"):
        monkeypatch.setattr(lake.folder, method, None)
    manifests_df = table(
        spark, "stored_manifests", [{"match_id": "m", "telemetry_url": "url"}]
    )
    response = {
        "download_id": 3,
        "telemetry_url": "url",
        "status": 200,
        "body": json.dumps([make_position_event("Ann", 1)] * 2),
    }
    deliver(
        partial(ingestion.silver_fanout, manifests=manifests_df, silver=lake),
        [response],
        "telemetry_responses",
    )
    expected = [
        (name, 3, 2 if name == "player_positions" else 0)
        for name in sorted(lake.datasets)
    ]
    assert (
        collect_sorted_rows(lake.recount(), "dataset", "download_id", "row_count")
        == expected
    )


def test_single_log_batch_starts_one_write_task_per_dataset(
    spark, deliver, tmp_path, monkeypatch
):
    lake = MatchLake(spark, str(tmp_path / "lake"))
    task_count = spark.sparkContext.accumulator(0)
    manifests_df = table(
        spark,
        "stored_manifests",
        [{"match_id": match_id, "telemetry_url": "url"} for match_id in "abcde"],
    )
    original_map_in_arrow = type(manifests_df).mapInArrow

    def map_with_task_counter(df, func, schema):
        def count_and_run_task(batches):
            task_count.add(1)
            yield from func(batches)

        return original_map_in_arrow(df, count_and_run_task, schema)

    monkeypatch.setattr(type(manifests_df), "mapInArrow", map_with_task_counter)
    response = {
        "download_id": 3,
        "telemetry_url": "url",
        "status": 200,
        "body": json.dumps([make_position_event("Ann", 1)]),
    }
    deliver(
        partial(ingestion.silver_fanout, manifests=manifests_df, silver=lake),
        [response],
        "telemetry_responses",
    )
    assert task_count.value == len(lake.datasets)
    assert collect_sorted_rows(lake.read("player_positions"), "match_id") == [
        *zip("abcde")
    ]


def test_write_task_count_scales_up_to_shuffle_partitions(spark):
    with session_options(spark, {"spark.sql.shuffle.partitions": "500"}):
        assert mounted.write_task_count(spark, objects=10**6, rows=0) == 500
        assert mounted.write_task_count(spark, objects=1000, rows=10**9) == 500
        assert mounted.write_task_count(spark, objects=0, rows=0) == 1
