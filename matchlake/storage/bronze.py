"""Bronze layer: raw data stored as received, plus audit tables of fetched and rejected inputs."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.paths import (
    MANIFEST_PATH,
    manifest_path,
    raw_log_path,
    path_segment_of,
)
from matchlake.session import repartition_across_cluster
from matchlake.sources.files import read_json_files
from matchlake.storage import mounted
from matchlake.storage.folders import Folder
from matchlake.storage.objects import (
    ancestor_folder_name,
    read_objects,
    write_text_objects,
)
from matchlake.storage.warehouse import (
    Change,
    ParquetWarehouse,
    key_bucket,
    list_partitions,
)

# Names of the audit tables in `BronzeLake.records`.
MATCH_DOCUMENTS = "match_documents"
MANIFEST_OUTCOMES = "manifest_outcomes"
REJECTED_MANIFESTS = "rejected_manifests"
REJECTED_LAKE_FILES = "rejected_lake_files"
LOG_DOWNLOADS = "log_downloads"


class BronzeLake:
    """Storage for one manifest per ingest date and match, one raw log per match, and the audit tables in `records`."""

    def __init__(self, spark: SparkSession, root: str):
        self.folder = Folder(spark, root)
        self.records = ParquetWarehouse(spark, f"{root}/bronze/records")

    def record_requests(self, table: str, outcomes: DataFrame) -> DataFrame:
        """Upsert and return the latest request per match and outcome, so a failure never overwrites a success."""
        return self.records.save(
            table,
            Change.upsert(outcomes, "match_id", "outcome").within(
                key_bucket("match_id")
            ),
        )

    def recorded_requests(self, table: str, matches: DataFrame) -> DataFrame | None:
        """Read recorded requests from the partitions covering `matches`, or return None if the table is missing."""
        if not self.records.exists(table):
            return None
        return self.records.read(
            table, list_partitions(matches, key_bucket("match_id"))
        )

    def read_manifests(
        self, ingest_date: str | None = None, match_id: str | None = None
    ) -> DataFrame:
        """Read manifest files as `path`, `ingest_date`, `folder` and `body`, optionally filtered by date or match.

        Raises `MissingSourceError` if the lake is missing, or if both filters are given and that file is missing.
        """
        pattern = MANIFEST_PATH % tuple(
            "*" if key is None else path_segment_of(key)
            for key in (ingest_date, match_id)
        )
        source = (
            (self.folder.uri, pattern)
            if "*" in pattern
            else (f"{self.folder.uri}/{pattern}",)
        )
        path_parts = F.split("path", "/")
        key_columns = F.element_at(path_parts, -4).alias("ingest_date"), F.element_at(
            path_parts, -2
        ).alias("folder")
        return read_json_files(self.records.spark, *source).select(
            "path", *key_columns, "body"
        )

    def write_manifests(self, manifests: DataFrame) -> int:
        """Write or overwrite each `raw_manifest` under its `ingest_date` and `match_id`, and return the count."""
        objects = manifests.select(
            "match_id",
            manifest_path().alias("path"),
            F.col("raw_manifest").alias("body"),
        )
        return write_text_objects(
            repartition_across_cluster(objects, "match_id"), self.folder
        ).count()

    def write_logs(self, logs: DataFrame) -> DataFrame:
        """Write each non-null `body` as the raw log for its `match_id`, and return the rows without `body`.

        Writes are lazy and only run when the returned DataFrame is evaluated.
        """
        return write_text_objects(logs.withColumn("path", raw_log_path()), self.folder)

    def read_logs(self, matches: DataFrame) -> DataFrame:
        """Read the raw logs for only the given matches, as `match_id` and `body`."""
        if self.folder.mount:
            log_files = (
                matches.select("match_id")
                .distinct()
                .withColumn(mounted.PATH, raw_log_path())
            )
            existing_files = mounted.with_required_file_metric(
                self.folder, log_files, "size", os.path.getsize
            )
            return mounted.read_texts(self.folder, existing_files.drop("size"))
        paths = sorted({path for (path,) in matches.select(raw_log_path()).collect()})
        reader = self.records.spark.read.format("binaryFile")
        logs = read_objects(
            self.folder, reader, paths, {"match_id": ancestor_folder_name()}, matches
        )
        return logs.selectExpr("match_id", "string(content) AS body")
