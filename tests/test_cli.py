import json
import re
from pathlib import Path

import pytest

from matchlake.cli import main
from matchlake.datasets import REMEDY_USE_CONFIG
from matchlake.queries import named_queries
from matchlake.sources.snapshot import Snapshot
from tests.support import data_folder


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that captures stdout. {data} expands to a snapshot path and {out} to a temp directory."""

    def run_command(command: str) -> str:
        main(command.format(data=data_folder("sf0.001"), out=tmp_path).split())
        return capsys.readouterr().out

    return run_command


def test_pipeline_runs_end_to_end(spark, run, tmp_path):
    common_args = "--lake {out}/lake --run-time 2024-02-01T00:00:00Z"
    run(f"extract-manifests --recorded {{data}} {common_args}")
    run(
        f"load-manifests --source {{out}}/lake/bronze/2024-02-01 --warehouse {{out}}/db {common_args}"
    )
    run(
        "build-silver --manifests {out}/db --stored-events {data}/telemetry_events.parquet --recorded {data} "
        f"--new-only --report {{out}}/report {common_args}"
    )
    loaded_counts = json.loads(
        run(f"load-serving --warehouse {{out}}/db {common_args}")
    )

    written_counts_df = (
        spark.read.parquet(str(tmp_path / "report")).groupBy("dataset").sum("row_count")
    )
    assert (
        loaded_counts == dict(written_counts_df.collect())
        and loaded_counts["player_positions"] > 0
    )
    assert json.loads(run("compact-silver --lake {out}/lake"))["player_positions"] == 1
    assert (
        json.loads(run(f"load-serving --warehouse {{out}}/db {common_args}"))
        == loaded_counts
    )
    run("audit-serving --lake {out}/lake --warehouse {out}/db --report {out}/findings")
    assert spark.read.parquet(str(tmp_path / "findings")).count() == 0
    run("read-table game_state --warehouse {out}/db --report {out}/export")
    assert (
        spark.read.parquet(str(tmp_path / "export")).count()
        == loaded_counts["game_state"]
    )


@pytest.mark.parametrize(
    ("line", "printed"),
    [
        ("query top_event_types --tables {data}", "LogPlayerPosition"),
        (
            "ingest-all --recorded {data} --lake {out}/lake --layout packed --warehouse {out}/db",
            "inserted",
        ),
        (
            "fetch-telemetry --manifests {data}/stored_manifests.parquet --recorded {data} --lake {out}",
            "saved",
        ),
        (
            "resume-silver --events {data}/telemetry_events.parquet --lake {out}",
            "event_count",
        ),
        (
            "explore-samples --recorded {data} --output {out} --matches-per-sample 1",
            "top_event_type",
        ),
        (
            "build-catalogue --source {data}/game_records.parquet --format parquet --warehouse {out}",
            '"games": 50',
        ),
        (
            "upsert-catalogue --source {data}/game_records.parquet --output {out}",
            "current_games",
        ),
        (
            "load-datasets-from-events --events {data}/telemetry_events.parquet --warehouse {out} "
            f"--datasets {REMEDY_USE_CONFIG}",
            "log_remedy_use",
        ),
    ],
    ids=lambda text: text.split()[0],
)
def test_command_prints_expected_output(run, line, printed):
    assert printed in run(line)


def test_stream_processes_available_events_and_stops(spark, run, tmp_path):
    events_df = Snapshot(spark, data_folder("sf0.001")).events
    events_df.write.parquet(str(tmp_path / "feed"))
    run(
        "stream-unique-events --source {out}/feed --checkpoint {out}/progress --output {out}/events"
    )
    output_df = spark.read.parquet(str(tmp_path / "events"))
    assert (
        output_df.count()
        == events_df.select("match_id", "event_seq").distinct().count()
    )


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs/queries.md").read_text(
        encoding="utf-8"
    )
    assert set(named_queries()) <= set(
        re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE)
    )
