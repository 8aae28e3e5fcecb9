"""Reader for snapshots: directories containing the eight input tables, each stored as `<name>.parquet`."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from matchlake.operators.documents import get_latest_documents
from matchlake.sources.match_service import MatchService
from matchlake.sources.schemas import TABLES
from matchlake.sources.transport import RecordedTransport

# Fixed run timestamp for the named queries, so reruns on the same snapshot are deterministic.
SNAPSHOT_TIME = datetime(2024, 2, 1, tzinfo=UTC)


@dataclass(frozen=True)
class Snapshot:
    """Read-only access to the input tables in a directory, using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path to a table's file or directory."""
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.read.schema(TABLES[name]).parquet(self.path(name))

    @property
    def events(self) -> DataFrame:
        """Typed telemetry events from previously ingested logs."""
        return self.read("telemetry_events")

    @property
    def samples(self) -> DataFrame:
        """All recorded responses to requests for recent matches."""
        return self.read("sample_responses")

    @property
    def match_responses(self) -> DataFrame:
        """All recorded responses to match document requests."""
        return self.read("match_responses")

    @property
    def documents(self) -> DataFrame:
        """The latest complete document for each match."""
        return get_latest_documents(self.match_responses)

    @property
    def log_responses(self) -> DataFrame:
        """All recorded responses to event log requests."""
        return self.read("telemetry_responses")

    @property
    def manifest_files(self) -> DataFrame:
        """Manifest files pending ingestion."""
        return self.read("manifest_files")

    @property
    def manifests(self) -> DataFrame:
        """The manifest table written by previous runs, with one row per match."""
        return self.read("stored_manifests")

    @property
    def games(self) -> DataFrame:
        """All game records returned by the catalogue service."""
        return self.read("game_records")

    @property
    def service(self) -> MatchService:
        """A match service client that replays the recorded responses."""
        return MatchService(
            api=RecordedTransport(
                self.match_responses, key="match_id", answer_id="response_id"
            ),
            archive=RecordedTransport(
                self.log_responses, key="telemetry_url", answer_id="download_id"
            ),
        )
