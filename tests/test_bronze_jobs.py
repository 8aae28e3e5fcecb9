import gzip
import io
import json
import os
import urllib.error
import urllib.request
from datetime import timedelta
from pathlib import Path

import pytest

from matchlake.errors import MissingSourceError, RejectedInputError
from matchlake.operators.samples import extract_match_ids
from matchlake.plans import bronze as jobs
from matchlake.plans.explore import explore_sampled_matches
from matchlake.sources.files import (
    read_json_files,
    read_manifest_files,
    read_sample_files,
)
from matchlake.sources.match_service import MatchService
from matchlake.sources.transport import HttpTransport, Request, send_request
from matchlake.storage.bronze import BronzeLake
from tests.support import (
    RUN_TIME,
    START_TIME,
    create_responses_df,
    make_asset,
    make_event,
    get_file_fingerprints,
    make_recorded_service,
    collect_sorted_rows,
    sample,
    table,
)

# The token and URLs are dummy values for these tests.
TOKEN = "made-up-token"
API = "https://api.example.invalid"


def make_scripted_service(
    request_log: Path, responses_by_url: dict[str, list[tuple]]
) -> MatchService:
    """Create an offline stub service that returns each URL's responses in order and appends every request to `request_log`."""
    request_log.touch()

    def fake_send(request):
        request_count = sum(
            json.loads(line)[0] == request.url
            for line in request_log.read_text().splitlines()
        )
        with request_log.open("a") as log_file:
            log_file.write(
                json.dumps(
                    [request.url, request.headers.get("Authorization"), request.timeout]
                )
                + "\n"
            )
        responses = responses_by_url.get(request.url, [(404, None)])
        return responses[min(request_count, len(responses) - 1)]

    transport = HttpTransport(connections=2, first_pause=0, send=fake_send)
    return MatchService(transport, transport, API, TOKEN)


def read_logged_requests(request_log: Path) -> list[tuple]:
    return sorted(
        tuple(json.loads(line)) for line in request_log.read_text().splitlines()
    )


def create_manifests_df(spark, **urls):
    return table(
        spark,
        "stored_manifests",
        (
            {"match_id": match_id, "telemetry_url": url}
            for match_id, url in urls.items()
        ),
    )


def test_fetch_match_details_fetches_once_with_token_and_returns_failures_as_rows(
    spark, bronze, tmp_path
):
    build_url = f"{API}/shards/steam/matches/".__add__
    request_log = tmp_path / "journal"
    responses_by_url = {
        build_url("ok"): [(429, None), (200, "{}")],
        build_url("cut"): [(200, "{")],
        build_url("slow"): [(None, None)],
    }
    service = make_scripted_service(request_log, responses_by_url)
    matches_df = spark.createDataFrame(
        [(match_id, "steam") for match_id in ("ok", "cut", "slow", "a/b c")],
        ["match_id", "shard"],
    )

    fetched_df = jobs.fetch_match_details(matches_df, service, bronze)

    expected_outcomes = [
        ("a/b c", "http_error", 404),
        ("cut", "bad_json", 200),
        ("ok", "ok", 200),
        ("slow", "timeout", None),
    ]
    assert (
        collect_sorted_rows(fetched_df, "match_id", "outcome", "status")
        == expected_outcomes
    )
    assert collect_sorted_rows(fetched_df.filter("body IS NOT NULL"), "body") == [
        ("{}",)
    ]
    requested_ids = ["a%2Fb%20c", "cut", "ok", "ok", "slow", "slow", "slow"]
    assert read_logged_requests(request_log) == [
        (build_url(match_id), f"Bearer {TOKEN}", 60) for match_id in requested_ids
    ]
    assert TOKEN not in repr(service) + repr(fetched_df.collect())


def test_failed_request_preserves_previously_saved_document(spark, bronze):
    match_df = spark.createDataFrame([("m", "steam")], ["match_id", "shard"])
    for status, body in ((200, '{"v": 1}'), (200, '{"v": 2}'), (503, None)):
        jobs.fetch_match_details(
            match_df, make_recorded_service(spark, [("m", status, body)]), bronze
        )
    assert collect_sorted_rows(
        bronze.records.read("match_documents").filter("outcome = 'ok'"), "body"
    ) == [('{"v": 2}',)]


def test_fetch_samples_queries_each_shard_and_raises_if_all_fail(spark, tmp_path):
    service = make_scripted_service(
        tmp_path / "journal",
        {f"{API}/shards/steam/samples": [(200, json.dumps(sample("m")))]},
    )
    samples_df = jobs.fetch_samples(spark, service, ["steam", "console"], RUN_TIME)
    assert collect_sorted_rows(samples_df, "shard", "status") == [
        ("console", 404),
        ("steam", 200),
    ]
    with pytest.raises(MissingSourceError, match="404"):
        jobs.fetch_samples(spark, service, ["console"], RUN_TIME)


def test_sample_ids_are_ordered_by_file_modification_time(spark, tmp_path):
    for name, mtime in (("late", 9), ("early", 5), ("also early", 5)):
        (tmp_path / f"{name}.json").write_text(json.dumps(sample(name), indent=2))
        os.utime(tmp_path / f"{name}.json", (mtime, mtime))
    match_by_sample_id = dict(
        collect_sorted_rows(
            extract_match_ids(read_sample_files(spark, str(tmp_path), "steam")),
            "sample_id",
            "match_id",
        )
    )
    assert (
        len(match_by_sample_id) == 3
        and match_by_sample_id[max(match_by_sample_id)] == "late"
    )


def test_logs_are_downloaded_without_credentials_and_only_when_missing(
    spark, bronze, tmp_path
):
    request_log = tmp_path / "journal"
    service = make_scripted_service(
        request_log, {"shared": [(200, "[1, {}]")], "new": [(200, "[]")]}
    )
    saved_df = jobs.ensure_logs(
        create_manifests_df(spark, a="shared", b="shared", c="gone", d="", e=None),
        service,
        bronze,
    )
    assert collect_sorted_rows(saved_df, "match_id", "element_count") == [
        ("a", 2),
        ("b", 2),
    ]
    assert read_logged_requests(request_log) == [
        ("gone", None, 60),
        ("shared", None, 60),
    ]
    fingerprints_before = get_file_fingerprints(tmp_path / "lake/bronze/telemetry")
    assert set(fingerprints_before) == {"a/telemetry.json", "b/telemetry.json"}

    saved_df = jobs.ensure_logs(
        create_manifests_df(spark, a="shared", b="new"), service, bronze
    )

    assert [url for url, *_ in read_logged_requests(request_log)] == [
        "gone",
        "new",
        "shared",
    ]
    assert collect_sorted_rows(bronze.read_logs(saved_df)) == [
        ("a", "[1, {}]"),
        ("b", "[]"),
    ]
    assert (
        get_file_fingerprints(tmp_path / "lake/bronze/telemetry")["a/telemetry.json"]
        == fingerprints_before["a/telemetry.json"]
    )


def test_fetch_telemetry_raises_on_any_failure_in_strict_mode(spark, bronze):
    service = make_recorded_service(spark, logs=[("good", 200, []), ("bad", 200, "[")])
    jobs.fetch_telemetry(
        create_manifests_df(spark, a="good"), service, bronze, strict=True
    )
    with pytest.raises(RejectedInputError, match="bad_json"):
        jobs.fetch_telemetry(
            create_manifests_df(spark, a="good", b="bad"), service, bronze, strict=True
        )


def test_send_request_handles_gzip_errors_and_non_http_urls(monkeypatch):
    def fake_urlopen(request, timeout):
        assert timeout == 5 and request.unredirected_hdrs == {"Authorization": TOKEN}
        if request.selector == "/missing":
            raise urllib.error.HTTPError(request.full_url, 404, "", None, None)
        if request.selector == "/slow":
            raise TimeoutError
        response = io.BytesIO(gzip.compress('["é"]'.encode()))
        response.status, response.headers = 200, {"Content-Encoding": "gzip"}
        return response

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    urls = [f"{API}/log", f"{API}/missing", f"{API}/slow", "file:///etc/hostname"]
    expected = [(200, '["é"]'), (404, None), (None, None), (None, None)]
    assert [
        send_request(Request(url, {"Authorization": TOKEN}, 5)) for url in urls
    ] == expected


def test_extracted_manifests_are_overwritten_on_rerun_and_can_be_loaded(
    spark, bronze, warehouse, tmp_path
):
    samples_df = create_responses_df(
        spark,
        "sample_responses",
        [("steam", 200, sample("007", "../up", "lost", "007"))],
    )
    for url in ("old", "new"):
        service = make_recorded_service(
            spark,
            [
                (match_id, 200, {"included": [make_asset(url)]})
                for match_id in ("007", "../up")
            ],
        )
        jobs.extract_match_manifests(
            samples_df, service, bronze, RUN_TIME, refresh=True
        )
    outage_result_df = jobs.extract_match_manifests(
        samples_df, make_recorded_service(spark), bronze, RUN_TIME, refresh=True
    )
    assert collect_sorted_rows(outage_result_df, "outcome") == [
        ("no_document",),
        ("written",),
        ("written",),
    ]
    partition_dir = tmp_path / "lake/bronze/2024-02-01"
    assert (
        len(get_file_fingerprints(tmp_path, "manifest.json"))
        == len(get_file_fingerprints(partition_dir / "matches"))
        == 2
    )
    manifest = json.loads((partition_dir / "matches/007/manifest.json").read_text())
    assert manifest == {
        "match_id": "007",
        "telemetry_url": "new",
        "map_name": None,
        "game_mode": None,
    }

    loaded_df = jobs.load_manifest_table(
        read_manifest_files(spark, str(partition_dir)), bronze, warehouse, RUN_TIME
    )
    assert collect_sorted_rows(loaded_df, "match_id", "telemetry_url") == [
        ("../up", "new"),
        ("007", "new"),
    ]


def manifest_files(spark, *bodies):
    rows = (
        {"file_id": i, "written_at": START_TIME, "body": json.dumps(body, indent=2)}
        for i, body in enumerate(bodies)
    )
    return table(spark, "manifest_files", rows)


def test_upsert_of_latest_manifest_overwrites_all_columns_and_is_idempotent(
    spark, bronze, any_warehouse
):
    previous_run_time = RUN_TIME - timedelta(days=1)
    existing_manifests = [
        {"match_id": match_id, "telemetry_url": "old", "map_name": "isle"}
        for match_id in ("kept", "m")
    ]
    jobs.load_manifest_table(
        manifest_files(spark, *existing_manifests),
        bronze,
        any_warehouse,
        previous_run_time,
    )
    latest_manifest = {
        "match_id": "m",
        "telemetry_url": "last",
        "match_created_at": "2024-01-05T12:00:00+02:00",
        "extra": [1],
    }
    files_df = manifest_files(
        spark,
        {"match_id": "m", "telemetry_url": "first"},
        latest_manifest,
        {"match_id": "m"},
    )
    for _ in range(2):
        loaded_df = jobs.load_manifest_table(files_df, bronze, any_warehouse, RUN_TIME)
        assert collect_sorted_rows(
            loaded_df,
            "match_id",
            "telemetry_url",
            "map_name",
            "match_created_at",
            "ingested_at",
        ) == [
            ("kept", "old", "isle", None, previous_run_time),
            ("m", "last", None, START_TIME, RUN_TIME),
        ]
        assert (
            json.loads(loaded_df.filter("match_id = 'm'").first().raw_manifest)
            == latest_manifest
        )
        rejected_df = bronze.records.read("rejected_manifests")
        assert collect_sorted_rows(rejected_df, "file_id", "reject_reason") == [
            (2, "no_telemetry_url")
        ]


def test_strict_validation_or_missing_source_raises_before_writing_manifest_table(
    spark, bronze, warehouse, tmp_path
):
    with pytest.raises(RejectedInputError, match="no_match_id"):
        jobs.load_manifest_table(
            manifest_files(spark, {}), bronze, warehouse, RUN_TIME, strict=True
        )
    with pytest.raises(MissingSourceError):
        read_manifest_files(spark, str(tmp_path / "nowhere"))
    assert not warehouse.exists(jobs.MANIFEST_TABLE)


def test_raw_logs_are_split_into_events_and_quarantine(spark, warehouse, tmp_path):
    logs_dir = tmp_path / "logs"
    logs_dir.mkdir()
    (logs_dir / "good.json").write_text(
        json.dumps([make_event("A", vehicle={"feulPercent": 5}), 3], indent=2)
    )
    # This JSON is intentionally truncated.
    (logs_dir / "cut.json").write_text('[{"_T": "A"}, {"_T"')
    logs_df = read_json_files(spark, str(logs_dir))
    with pytest.raises(RejectedInputError, match="cut.json"):
        jobs.read_telemetry(logs_df, warehouse, strict=True)
    assert not warehouse.exists("events")

    jobs.read_telemetry(logs_df, warehouse)

    assert collect_sorted_rows(
        warehouse.read("events"), "event_seq", "_T", "vehicle.feulPercent"
    ) == [(0, "A", 5.0)]
    expected_quarantined = [("bad_event", "3"), ("bad_file", '[{"_T": "A"}, {"_T"')]
    assert (
        collect_sorted_rows(warehouse.read("quarantine"), "problem", "problem_text")
        == expected_quarantined
    )


def test_reads_all_json_files_regardless_of_size_or_name(
    spark, bronze, warehouse, tmp_path
):
    input_dir = tmp_path / "in [1] 100%"
    bodies = {
        "empty.json": "",
        "_a/manifest.json": "[]",
        "b/.c/d e.json": "[1]",
        "_f.json": "[2]",
        "x.json/*.json": "[3]",
    }
    for name, body in (bodies | {"notes.txt": "skipped"}).items():
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_text(body)
    files_df = read_json_files(spark, str(input_dir))
    assert collect_sorted_rows(files_df, "path", "body") == sorted(
        (f"file:{input_dir / name}", body) for name, body in bodies.items()
    )
    assert collect_sorted_rows(
        read_json_files(spark, str(input_dir / "empty.json")), "body"
    ) == [("",)]
    with pytest.raises(RejectedInputError, match="empty.json"):
        jobs.read_telemetry(files_df, warehouse, strict=True)
    validated_df = jobs.quarantine_invalid_manifests(
        read_manifest_files(spark, str(input_dir)), bronze
    )
    assert collect_sorted_rows(validated_df, "reject_reason") == [("unreadable",)] * 5


def test_manifest_values_are_read_verbatim_unless_json_is_malformed(spark, bronze):
    json_prefix = (
        '{"match_id": 1.50, "telemetry_url": -1e3, "note": "2 \\" [", "other": '
    )
    valid_values = ["9" * 1200, '[{"k": ' * 600 + "1" + "}]" * 600]
    # These JSON values are intentionally malformed.
    malformed_values = [
        "01",
        "{1: 2}",
        "1.",
        "[" * 1200 + "1," + "]" * 1200,
        "[" * 1200 + "]" * 1199,
    ]
    rows = [
        {"file_id": i, "body": f"{json_prefix}{value}}}"}
        for i, value in enumerate(valid_values + malformed_values)
    ]
    validated_df = jobs.quarantine_invalid_manifests(
        table(spark, "manifest_files", rows), bronze
    )
    expected = [
        (
            (i, "1.50", "-1e3", None)
            if i < len(valid_values)
            else (i, None, None, "unreadable")
        )
        for i in range(len(rows))
    ]
    assert (
        collect_sorted_rows(
            validated_df, "file_id", "match_id", "telemetry_url", "reject_reason"
        )
        == expected
    )


def test_rebuilds_manifest_table_from_lake_files_only(
    spark, remote_path, any_warehouse
):
    def make_manifest_json(match_id, url):
        return json.dumps({"match_id": match_id, "telemetry_url": url, "unknown": 1})

    lake = BronzeLake(spark, f"{remote_path}/lake")
    with pytest.raises(MissingSourceError):
        jobs.rebuild_manifest_table(lake, any_warehouse, RUN_TIME)
    manifest_rows = [
        ("2024-01-01", "_a", make_manifest_json("_a", "old"), "superseded"),
        ("2024-01-01", "a/b", make_manifest_json("a/b", "odd"), "restored"),
        ("2024-01-02", "007", "", "rejected"),
        ("2024-01-02", "_a", make_manifest_json("_a", "new"), "restored"),
        ("2024-01-03", "_a", make_manifest_json("_a", ""), "rejected"),
    ]
    lake.write_manifests(
        spark.createDataFrame(
            manifest_rows, ["ingest_date", "match_id", "raw_manifest", "outcome"]
        )
    )

    report_df = jobs.rebuild_manifest_table(lake, any_warehouse, RUN_TIME)

    expected = [
        (ingest_date, folder, len(body), outcome)
        for ingest_date, folder, body, outcome in manifest_rows
    ]
    assert (
        collect_sorted_rows(report_df, "ingest_date", "folder", "size_bytes", "outcome")
        == expected
    )
    restored_rows = collect_sorted_rows(
        any_warehouse.read(jobs.MANIFEST_TABLE),
        "ingest_date",
        "match_id",
        "raw_manifest",
    )
    assert restored_rows == [row[:3] for row in manifest_rows if row[3] == "restored"]
    assert collect_sorted_rows(
        lake.records.read("rejected_lake_files"), "reject_reason"
    ) == [("no_telemetry_url",), ("unreadable",)]
    assert collect_sorted_rows(lake.read_manifests("2024-01-02", "007"), "body") == [
        ("",)
    ]
    with pytest.raises(MissingSourceError):
        lake.read_manifests("2024-01-02", "absent")


def test_incremental_run_reads_and_writes_only_affected_partition(spark, bronze):
    service = make_recorded_service(spark, logs=[(str(i), 200, []) for i in range(40)])
    jobs.ensure_logs(
        create_manifests_df(spark, **{f"m{i}": str(i) for i in range(40)}),
        service,
        bronze,
    )
    single_manifest_df = create_manifests_df(spark, m0="1")
    files_before = set(bronze.records.read("log_downloads").inputFiles())
    assert (
        len(bronze.recorded_requests("log_downloads", single_manifest_df).inputFiles())
        == 1
        and len(files_before) > 10
    )
    jobs.ensure_logs(single_manifest_df, service, bronze)
    assert (
        len(files_before ^ set(bronze.records.read("log_downloads").inputFiles())) == 1
    )


def test_explore_sampled_matches_writes_tables_and_skips_only_failures(
    spark, warehouse
):
    kill_events = [
        make_event("LogPlayerKill", victim={"name": f"v{i}"}, novelty={"size": i})
        for i in range(7)
    ]
    service = make_recorded_service(
        spark,
        [
            (
                match_id,
                200,
                {"data": {"id": match_id}, "included": [make_asset(match_id)]},
            )
            for match_id in ("full", "no_log", "empty", "unasked")
        ],
        [("full", 200, [make_event("LogWave"), 1, *kill_events]), ("empty", 200, [])],
    )
    samples_df = create_responses_df(
        spark,
        "sample_responses",
        [("steam", 200, sample("full", "no_log", "empty", None, "unasked"))],
    )

    summary_df = explore_sampled_matches(
        samples_df, service, warehouse, matches_per_sample=4
    )

    assert collect_sorted_rows(
        summary_df, "position", "assets", "event_count", "kills", "top_event_type"
    ) == [
        (0, 1, 8, 7, "LogPlayerKill"),
        (1, 1, None, None, None),
        (2, 1, 0, 0, None),
        (3, None, None, None, None),
    ]
    assert collect_sorted_rows(warehouse.read("matches"), "id") == [
        ("empty",),
        ("full",),
        ("no_log",),
    ]
    assert collect_sorted_rows(
        warehouse.read("events").filter("event_seq = 8"), "match_id", "`novelty.size`"
    ) == [("full", 6)]
    assert collect_sorted_rows(warehouse.read("first_kills"), "victim_name") == [
        (f"v{i}",) for i in range(5)
    ]
    assert ("full", "$[0]._T", "str") in collect_sorted_rows(
        warehouse.read("log_shapes")
    )
