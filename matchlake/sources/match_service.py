"""Client for the match service, which provides sampled match lists, match documents and event logs."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.json_text import is_json_object, json_array_size
from matchlake.functions.times import time_literal
from matchlake.sources.transport import HttpTransport, Transport, outcome


@dataclass(frozen=True)
class MatchService:
    """DataFrame client for the match service. Results are lazy: materialize them once to avoid repeat requests.

    `api` fetches samples and documents using the token. `archive` fetches logs and never receives the token.
    """

    api: Transport = HttpTransport()
    archive: Transport = HttpTransport()
    base_url: str = ""
    token: str | None = field(default=None, repr=False)
    timeout: float = 60

    def samples(
        self, spark: SparkSession, shards: Sequence[str], run_time: datetime
    ) -> DataFrame:
        """Fetch each shard's list of recent matches, returning rows with the `sample_responses` schema."""
        urls = [
            (shard, f"{self.base_url}/shards/{shard}/samples")
            for shard in dict.fromkeys(shards)
        ]
        responses = self._ask_api(
            spark.createDataFrame(urls, "shard string, url string")
        )
        return responses.select(
            F.col("answer_id").alias("sample_id"),
            "shard",
            time_literal(run_time).alias("fetched_at"),
            "status",
            "body",
        )

    def documents(self, matches: DataFrame) -> DataFrame:
        """Fetch the document for each (`match_id`, `shard`) row. `body` is null unless `outcome` is 'ok'."""
        url = F.format_string(
            "%s/shards/%s/matches/%s",
            F.lit(self.base_url),
            _encode_path_segment("shard"),
            _encode_path_segment("match_id"),
        )
        responses = self._ask_api(matches.select("match_id", "shard", url.alias("url")))
        return responses.select(
            "match_id",
            "shard",
            outcome("ok"),
            F.col("answer_id").alias("response_id"),
            "status",
            "body",
        )

    def logs(self, urls: DataFrame) -> DataFrame:
        """Download the event log at each row's `telemetry_url`. `body` is null unless `outcome` is 'saved'."""
        responses = self.archive.ask(
            urls.withColumn("url", F.col("telemetry_url")),
            {},
            self.timeout,
            json_array_size,
        )
        downloads = responses.select(
            *urls.columns, outcome("saved"), "answer_id", "status", "records", "body"
        )
        return downloads.withColumnsRenamed(
            {"answer_id": "download_id", "records": "element_count"}
        )

    def _ask_api(self, requests: DataFrame) -> DataFrame:
        headers = {"Accept": "application/vnd.api+json"}
        if self.token:
            headers["Authorization"] = f"Bearer {self.token}"
        return self.api.ask(
            requests,
            headers,
            self.timeout,
            lambda body: F.when(is_json_object(body), 1),
        )


def _encode_path_segment(column: str) -> Column:
    """Percent-encode a string column for use as a URL path segment."""
    return F.replace(F.url_encode(column), F.lit("+"), F.lit("%20"))
