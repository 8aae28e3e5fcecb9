"""Shared CLI options and the run context that resolves them to inputs and destinations."""

import argparse
import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from matchlake.datasets import STANDARD, load_datasets
from matchlake.errors import MissingSourceError
from matchlake.plans.bronze import MANIFEST_TABLE, fetch_samples
from matchlake.queries import named_queries
from matchlake.session import empty_table
from matchlake.sources.catalogue_service import CatalogueService, access_token
from matchlake.sources.files import read_sample_files
from matchlake.sources.match_service import MatchService
from matchlake.sources.schemas import TABLES
from matchlake.sources.snapshot import Snapshot
from matchlake.sources.transport import HttpTransport
from matchlake.storage.bronze import BronzeLake
from matchlake.storage.jdbc import JdbcWarehouse
from matchlake.storage.match_lake import MatchLake
from matchlake.storage.silver import PackedLake, SilverLake
from matchlake.storage.warehouse import ParquetWarehouse, Warehouse
from matchlake.streaming import feeds

_LAYOUTS = {"per-match": MatchLake, "packed": PackedLake}

OPTIONS = {
    "name": {
        "choices": named_queries(),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "table": {"metavar": "TABLE", "help": "name of a published table"},
    "--tables": {"required": True, "help": "snapshot folder with the input tables"},
    "--source": {"required": True, "help": "file or folder to read"},
    "--format": {
        "choices": ("json", "parquet"),
        "default": "json",
        "help": "of the source (default: %(default)s)",
    },
    "--samples": {
        "help": "Parquet table of saved samples (default: ask the service for --shards)"
    },
    "--sample-files": {"help": "folder of saved JSON samples of the first of --shards"},
    "--shards": {
        "nargs": "+",
        "default": ["steam"],
        "help": "shards to sample (default: steam)",
    },
    "--manifests": {
        "required": True,
        "help": "Parquet table of manifests, or a warehouse with the manifest table",
    },
    "--events": {"required": True, "help": "Parquet table of typed events"},
    "--stored-events": {
        "help": "Parquet table of typed events whose logs need no download"
    },
    "--service-url": {
        "default": "",
        "help": "address of the match service; the token is read from MATCHLAKE_TOKEN",
    },
    "--recorded": {
        "help": "snapshot folder whose saved responses stand in for the service"
    },
    "--connections": {
        "type": int,
        "default": 16,
        "help": "parallel requests (default: %(default)s)",
    },
    "--catalogue-url": {"required": True, "help": "address of the catalogue's service"},
    "--token-url": {
        "required": True,
        "help": "where MATCHLAKE_CLIENT_ID and MATCHLAKE_CLIENT_SECRET get a token",
    },
    "--games": {
        "type": int,
        "help": "ask only for the first so many games (default: all)",
    },
    "--numbered": {
        "action": "store_true",
        "help": "files are named like 17.json and load in that order, not by age",
    },
    "--refresh": {
        "action": "store_true",
        "help": "ask again for saved documents, to take in revisions",
    },
    "--lake": {"required": True, "help": "root of the bronze and silver lake"},
    "--layout": {
        "choices": _LAYOUTS,
        "default": "per-match",
        "help": "of the silver lake (default: %(default)s)",
    },
    "--datasets": {
        "type": load_datasets,
        "default": STANDARD,
        "help": "configuration file (default: built in)",
    },
    "--ingest-date": {"help": "only this date, as YYYY-MM-DD (default: all)"},
    "--warehouse": {
        "required": True,
        "help": "folder or JDBC URL; see MATCHLAKE_DB_USER and MATCHLAKE_DB_PASSWORD",
    },
    "--schema": {"default": "silver", "help": "database schema (default: %(default)s)"},
    "--output": {"required": True, "help": "folder to write to"},
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "ISO 8601, UTC by default (default: now)",
    },
    "--new-only": {
        "action": "store_true",
        "help": "take only the manifests that were loaded on the run's date",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail instead of setting bad input aside",
    },
    "--append": {
        "action": "store_true",
        "help": "add rows without replacing those of the same date and match",
    },
    "--matches-per-sample": {"type": int, "default": 2, "help": "default: %(default)s"},
    "--checkpoint": {"required": True, "help": "folder for the stream's progress"},
    "--every": {
        "help": "keep running at this interval, such as '1 minute' (default: catch up and stop)"
    },
    "--files-per-batch": {"type": int, "help": "default: all that have arrived"},
    "--report": {
        "help": "new folder for the whole result as Parquet (default: print its head)"
    },
    "--keep-work": {
        "action": "store_true",
        "help": "keep what the run writes below spark.checkpoint.dir",
    },
}


class Run:
    """The run time, inputs and destinations of one CLI invocation, resolved from its options."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self.time = getattr(options, "run_time", None) or datetime.now(UTC)

    def table(self, name: str, path: str | None) -> DataFrame:
        """Read Parquet files with the named input table's schema, or return an empty DataFrame if there is no path."""
        return (
            self.spark.read.schema(TABLES[name]).parquet(path)
            if path
            else empty_table(self.spark, TABLES[name])
        )

    def feed(self, name: str = "telemetry_events") -> DataFrame:
        """Read the source folder as a stream with the named input table's schema."""
        return feeds.read_feed(
            self.spark, self.options.source, TABLES[name], self.options.files_per_batch
        )

    def stream(self, writer: DataStreamWriter) -> None:
        """Run a streaming query until it has processed all available data or is stopped."""
        feeds.start(
            self.spark, writer, self.options.checkpoint, self.options.every
        ).awaitTermination()

    @property
    def service(self) -> MatchService:
        """The match service client, backed by HTTP or recorded responses."""
        if self.options.recorded:
            return Snapshot(self.spark, self.options.recorded).service
        http = HttpTransport(self.options.connections)
        return MatchService(
            http,
            http,
            self.options.service_url.rstrip("/"),
            os.environ.get("MATCHLAKE_TOKEN"),
        )

    @property
    def catalogue_service(self) -> CatalogueService:
        """The catalogue service client, with a newly fetched access token."""
        client_id = os.environ["MATCHLAKE_CLIENT_ID"]
        token = access_token(
            self.options.token_url, client_id, os.environ["MATCHLAKE_CLIENT_SECRET"]
        )
        return CatalogueService(
            self.options.catalogue_url.rstrip("/"), client_id, token
        )

    @property
    def samples(self) -> DataFrame:
        """Saved samples if specified, otherwise current samples fetched from the service."""
        if self.options.samples:
            return self.table("sample_responses", self.options.samples)
        if self.options.sample_files:
            return read_sample_files(
                self.spark, self.options.sample_files, self.options.shards[0]
            )
        if self.options.recorded:
            return Snapshot(self.spark, self.options.recorded).samples
        if not self.options.service_url:
            raise MissingSourceError(
                "Name a source of samples: --service-url, --recorded, --samples or --sample-files"
            )
        return fetch_samples(self.spark, self.service, self.options.shards, self.time)

    @property
    def manifests(self) -> DataFrame:
        """Manifests read from a warehouse's manifest table or from plain Parquet files."""
        warehouse = self._warehouse_at(self.options.manifests)
        if isinstance(warehouse, JdbcWarehouse) or warehouse.exists(MANIFEST_TABLE):
            return warehouse.read(MANIFEST_TABLE)
        return self.table("stored_manifests", self.options.manifests)

    @property
    def events(self) -> DataFrame:
        """The input telemetry events."""
        return self.table("telemetry_events", self.options.events)

    @property
    def stored_events(self) -> DataFrame:
        """Previously stored events whose logs do not need downloading. May be empty."""
        return self.table("telemetry_events", self.options.stored_events)

    @property
    def bronze(self) -> BronzeLake:
        """The lake's bronze (raw) layer."""
        return BronzeLake(self.spark, self.options.lake)

    @property
    def silver(self) -> SilverLake:
        """The lake's silver layer, in the configured layout."""
        return _LAYOUTS[self.options.layout](
            self.spark, self.options.lake, self.options.datasets
        )

    @property
    def match_lake(self) -> MatchLake:
        """The lake's silver layer, for commands that only support the per-match layout."""
        return MatchLake(self.spark, self.options.lake, self.options.datasets)

    @property
    def warehouse(self) -> Warehouse:
        """A JDBC warehouse if --warehouse is a JDBC URL, otherwise a Parquet warehouse."""
        return self._warehouse_at(self.options.warehouse)

    @property
    def output(self) -> ParquetWarehouse:
        """The output Parquet warehouse, for results with nested columns."""
        return ParquetWarehouse(self.spark, self.options.output)

    def _warehouse_at(self, location: str) -> Warehouse:
        if not location.startswith("jdbc:"):
            return ParquetWarehouse(self.spark, location)
        env_vars = {"user": "MATCHLAKE_DB_USER", "password": "MATCHLAKE_DB_PASSWORD"}
        credentials = {
            key: os.environ[env_var]
            for key, env_var in env_vars.items()
            if env_var in os.environ
        }
        return JdbcWarehouse(self.spark, location, self.options.schema, credentials)
