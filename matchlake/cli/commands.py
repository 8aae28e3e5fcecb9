"""CLI commands. Each function's name determines the command name, and its docstring is the help text."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from matchlake.cli.options import Run
from matchlake.functions.times import ingest_date_of
from matchlake.plans import (
    bronze,
    catalogue,
    explore,
    ingest,
    maintenance,
    serving,
    silver,
)
from matchlake.queries import named_queries
from matchlake.sources import files
from matchlake.streaming import ingestion, live

# Maps each command function to the options it accepts.
COMMANDS: dict[Callable, list[str]] = {}

_SERVICE_OPTIONS = ("--service-url", "--recorded", "--connections")
_SAMPLE_OPTIONS = (
    "--samples",
    "--sample-files",
    "--shards",
    *_SERVICE_OPTIONS,
    "--run-time",
)
_LAKE_OPTIONS = ("--lake", "--layout", "--datasets")
_SILVER_OPTIONS = (*_LAKE_OPTIONS, "--run-time")
_MANIFEST_OPTIONS = ("--manifests", "--schema")
_WAREHOUSE_OPTIONS = ("--warehouse", "--schema")
_STREAM_OPTIONS = ("--source", "--checkpoint", "--every", "--files-per-batch")


def _register_command(*options: str) -> Callable[[Callable], Callable]:
    def register(job: Callable) -> Callable:
        COMMANDS[job] = list(dict.fromkeys(options))
        return job

    return register


@_register_command("name", "--tables")
def query(run: Run) -> DataFrame:
    """Run a named query on a snapshot folder."""
    return named_queries()[run.options.name](run.spark, run.options.tables)


@_register_command("table", *_WAREHOUSE_OPTIONS)
def read_table(run: Run) -> DataFrame:
    """Show a published table, or export it as plain Parquet."""
    return run.warehouse.read(run.options.table)


@_register_command(
    *_SAMPLE_OPTIONS, "--stored-events", *_SILVER_OPTIONS, *_WAREHOUSE_OPTIONS
)
def ingest_all(run: Run) -> DataFrame:
    """Run the end-to-end pipeline from sampled matches to the serving tables."""
    return ingest.ingest_samples_to_serving(
        run.samples,
        run.stored_events,
        run.service,
        run.bronze,
        run.silver,
        run.warehouse,
        run.time,
    )


@_register_command(*_SAMPLE_OPTIONS, "--lake", "--refresh")
def extract_manifests(run: Run) -> DataFrame:
    """Fetch the sampled matches and write their manifest files."""
    return bronze.extract_match_manifests(
        run.samples, run.service, run.bronze, run.time, run.options.refresh
    )


@_register_command(
    "--source",
    "--format",
    "--numbered",
    "--lake",
    *_WAREHOUSE_OPTIONS,
    "--run-time",
    "--strict"
)
def load_manifests(run: Run) -> DataFrame:
    """Validate manifest files and upsert them into the manifest table."""
    if run.options.format == "json":
        source = files.read_manifest_files(
            run.spark, run.options.source, numbered=run.options.numbered
        )
    else:
        source = run.table("manifest_files", run.options.source)
    return bronze.load_manifest_table(
        source, run.bronze, run.warehouse, run.time, run.options.strict
    )


@_register_command("--lake", *_WAREHOUSE_OPTIONS, "--run-time")
def rebuild_manifests(run: Run) -> DataFrame:
    """Rebuild the manifest table from the manifest files in the bronze lake."""
    return bronze.rebuild_manifest_table(run.bronze, run.warehouse, run.time)


@_register_command(*_MANIFEST_OPTIONS, *_SERVICE_OPTIONS, "--lake", "--strict")
def fetch_telemetry(run: Run) -> DataFrame:
    """Download every manifest's log into the bronze lake."""
    return bronze.fetch_telemetry(
        run.manifests, run.service, run.bronze, run.options.strict
    )


@_register_command("--source", "--output", "--strict")
def read_telemetry(run: Run) -> DataFrame:
    """Parse a folder of raw logs into typed events and quarantine invalid records."""
    logs = files.read_json_files(run.spark, run.options.source).drop("written_at")
    return (
        bronze.read_telemetry(logs, run.output, run.options.strict)
        .groupBy("problem")
        .count()
    )


@_register_command(
    *_MANIFEST_OPTIONS,
    "--new-only",
    "--stored-events",
    *_SERVICE_OPTIONS,
    *_SILVER_OPTIONS
)
def build_silver(run: Run) -> DataFrame:
    """Split every manifest's log into the silver datasets."""
    manifests = run.manifests
    if run.options.new_only:
        manifests = manifests.filter(
            manifests["ingest_date"] == ingest_date_of(run.time)
        )
    return silver.build_silver_lake(
        manifests, run.stored_events, run.service, run.bronze, run.silver, run.time
    )


@_register_command("--events", *_SILVER_OPTIONS)
def resume_silver(run: Run) -> DataFrame:
    """Resume the silver load for the run date by writing the remaining stored matches."""
    return silver.resume_silver_run(run.events, run.silver, run.time)


@_register_command(*_MANIFEST_OPTIONS, *_SERVICE_OPTIONS, *_SILVER_OPTIONS)
def replace_reissued(run: Run) -> DataFrame:
    """Overwrite the run date's matches whose logs were reissued."""
    return silver.replace_reissued_matches(
        run.manifests, run.service, run.bronze, run.silver, run.time
    )


@_register_command("--lake", "--datasets", "--ingest-date")
def adopt_silver(run: Run) -> DataFrame:
    """Register externally written per-match silver files in the lake's ledger."""
    return run.match_lake.adopt_objects(run.options.ingest_date)


@_register_command("--lake", "--datasets", "--run-time")
def compact_silver(run: Run) -> dict[str, int]:
    """Compact per-match files for ingest dates before the run date, and report the number of dates compacted."""
    lake = run.match_lake
    return {
        name: maintenance.compact_silver_files(lake, name, before=run.time).count()
        for name in lake.datasets
    }


@_register_command(*_SILVER_OPTIONS, *_WAREHOUSE_OPTIONS, "--append")
def load_serving(run: Run) -> dict[str, int]:
    """Atomically load the run date's silver datasets into the serving tables."""
    return serving.load_serving_tables(
        run.silver, run.warehouse, run.time, append=run.options.append
    )


@_register_command(
    *_MANIFEST_OPTIONS, "--lake", "--datasets", *_WAREHOUSE_OPTIONS, "--run-time"
)
def serve_lake(run: Run) -> DataFrame:
    """Atomically load every manifest's per-match files, from any ingest date, into the serving tables."""
    return serving.serve_match_lake(
        run.manifests, run.match_lake, run.warehouse, run.time
    )


@_register_command(*_LAKE_OPTIONS, *_WAREHOUSE_OPTIONS)
def audit_serving(run: Run) -> DataFrame:
    """List the matches whose rows differ between the serving tables and the silver lake."""
    return maintenance.audit_serving_tables(run.silver, run.warehouse).filter(
        "verdict <> 'equal'"
    )


@_register_command("--events", "--datasets", *_WAREHOUSE_OPTIONS, "--run-time")
def load_datasets_from_events(run: Run) -> dict[str, int]:
    """Load configured datasets into the serving tables directly from stored events."""
    return serving.load_configured_datasets(
        run.events, run.options.datasets, run.warehouse, run.time
    )


@_register_command("--catalogue-url", "--token-url", "--games", *_WAREHOUSE_OPTIONS)
def fetch_catalogue(run: Run) -> dict[str, int]:
    """Overwrite the game catalogue with current records from the catalogue service."""
    records = catalogue.fetch_game_records(
        run.spark, run.catalogue_service, run.options.games
    )
    return {
        catalogue.CATALOGUE_TABLE: catalogue.build_game_catalogue(
            records, run.warehouse
        )
    }


@_register_command("--source", "--format", *_WAREHOUSE_OPTIONS)
def build_catalogue(run: Run) -> dict[str, int]:
    """Overwrite the game catalogue with saved records."""
    records = files.read_game_records(run.spark, run.options.source, run.options.format)
    return {
        catalogue.CATALOGUE_TABLE: catalogue.build_game_catalogue(
            records, run.warehouse
        )
    }


@_register_command("--source", "--output")
def upsert_catalogue(run: Run) -> dict[str, int]:
    """Upsert a Parquet batch of game records into the current games table."""
    batch = run.table("game_records", run.options.source)
    return {
        catalogue.CURRENT_GAMES_TABLE: catalogue.upsert_game_catalogue(
            batch, run.output
        )
    }


@_register_command(*_SAMPLE_OPTIONS, "--output", "--matches-per-sample")
def explore_samples(run: Run) -> DataFrame:
    """Flatten and summarise the first matches of every sample."""
    return explore.explore_sampled_matches(
        run.samples, run.service, run.output, run.options.matches_per_sample
    )


@_register_command(*_STREAM_OPTIONS, *_MANIFEST_OPTIONS, *_SILVER_OPTIONS)
def stream_silver(run: Run) -> None:
    """Split logs into the silver datasets as downloads arrive."""
    responses = run.feed("telemetry_responses")
    run.stream(
        ingestion.silver_fanout(
            responses, run.manifests, run.silver, run.options.run_time
        )
    )


@_register_command(*_STREAM_OPTIONS, *_MANIFEST_OPTIONS, *_WAREHOUSE_OPTIONS)
def stream_manifests(run: Run) -> None:
    """Upsert manifests as files arrive."""
    run.stream(
        ingestion.manifest_upsert(
            run.feed("manifest_files"), run.manifests, run.warehouse
        )
    )


@_register_command(*_STREAM_OPTIONS, "--output")
def stream_unique_events(run: Run) -> None:
    """Deduplicate the event stream and write each event exactly once."""
    run.stream(ingestion.write_deduplicated_events(run.feed(), run.options.output))


@_register_command(*_STREAM_OPTIONS, *_MANIFEST_OPTIONS, *_WAREHOUSE_OPTIONS)
def stream_map_rates(run: Run) -> None:
    """Count activity per map in sliding windows."""
    run.stream(live.map_event_rates(run.feed(), run.manifests, run.warehouse))


@_register_command(*_STREAM_OPTIONS, "--output")
def stream_attack_hits(run: Run) -> None:
    """Join attack events to their damage events."""
    run.stream(live.write_attack_hits(run.feed(), run.options.output))


@_register_command(*_STREAM_OPTIONS, *_WAREHOUSE_OPTIONS)
def stream_player_state(run: Run) -> None:
    """Track each player's latest position and kill count."""
    run.stream(live.player_state(run.feed(), run.warehouse))


@_register_command(*_STREAM_OPTIONS, "--output")
def stream_combat_sessions(run: Run) -> None:
    """Group each player's combat events into sessions."""
    run.stream(live.combat_sessions(run.feed(), run.output))
