"""Transports that map a DataFrame of requests to responses, over HTTP or by replaying recorded responses."""

import gzip
import http.client
import time
import urllib.error
import urllib.request
import zlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from matchlake.functions.columns import evaluate_once
from matchlake.operators.joins import materialize_keys
from matchlake.sources.schemas import INT, LONG, TEXT, struct

# Takes the name of a response body column and returns its record count, or null if the body is invalid.
BodyCheck = Callable[[str], Column]

# HTTP status code and body. Both are None after a timeout.
Response = tuple[int | None, str | None]


class Transport(Protocol):
    """Request interface used by the service clients. Implement it to add proxying, caching or recording."""

    def ask(
        self,
        requests: DataFrame,
        headers: Mapping[str, str],
        timeout: float,
        validator: BodyCheck,
    ) -> DataFrame:
        """Add `answer_id`, `status`, `body` and `records` to each request row (a `url` and an optional `payload`).

        All four are null if there is no response. `body` and `records` are null unless the status is 200 and
        `validator` returns a record count.
        """


@dataclass(frozen=True)
class RecordedTransport:
    """Transport that replays the latest valid response per `key`, or the latest response if none is valid."""

    responses: DataFrame
    key: str
    answer_id: str

    def ask(
        self,
        requests: DataFrame,
        headers: Mapping[str, str],
        timeout: float,
        validator: BodyCheck,
    ) -> DataFrame:
        """Join each request to its recorded response.

        Partial aggregation keeps one response per key in each task before the shuffle, however often a request was
        repeated. If the requests are small enough to broadcast, unrelated responses are dropped before validation.
        """
        requests, is_small = materialize_keys(requests, self.key)
        responses = (
            self.responses.join(F.broadcast(requests), self.key, "left_semi")
            if is_small
            else self.responses
        )
        response = F.struct(
            F.isnotnull("body"),
            F.col(self.answer_id).alias("answer_id"),
            "status",
            "body",
            "records",
        )
        best_responses = (
            _validate_responses(responses, validator)
            .groupBy(self.key)
            .agg(F.max(response).alias("best"))
        )
        joined = requests.join(best_responses, self.key, "left")
        return joined.select(
            *requests.columns,
            "best.answer_id",
            "best.status",
            "best.body",
            "best.records"
        )


@dataclass(frozen=True)
class Request:
    """An HTTP request, sent as a POST if it has a payload and as a GET otherwise."""

    url: str
    headers: Mapping[str, str] = field(repr=False)
    timeout: float
    payload: str | None = field(default=None, repr=False)


def send_request(request: Request) -> Response:
    """Send an HTTP request and return its status and body.

    The status is None for timeouts, failed transfers and non-HTTP URLs. `request.headers` are not sent on redirects.
    """
    if not request.url.lower().startswith(("https://", "http://")):
        return None, None
    try:
        data = None if request.payload is None else request.payload.encode()
        http_request = urllib.request.Request(
            request.url, data, {"Accept-Encoding": "gzip"}
        )
        for name, value in request.headers.items():
            http_request.add_unredirected_header(name, value)
        with urllib.request.urlopen(http_request, timeout=request.timeout) as response:
            content = response.read()
            if response.headers.get("Content-Encoding") == "gzip":
                content = gzip.decompress(content)
            return response.status, content.decode(errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, None
    except (OSError, EOFError, ValueError, http.client.HTTPException, zlib.error):
        return None, None


@dataclass(frozen=True)
class HttpTransport:
    """Transport that sends HTTP requests from `connections` parallel tasks.

    Timeouts, rate-limited requests and server errors are retried with exponential backoff.
    """

    connections: int = 16
    attempts: int = 3
    first_pause: float = 1.0
    send: Callable[[Request], Response] = send_request

    def ask(
        self,
        requests: DataFrame,
        headers: Mapping[str, str],
        timeout: float,
        validator: BodyCheck,
    ) -> DataFrame:
        """Send the requests and validate the responses.

        Tasks yield one response at a time, so each holds at most one log in memory. Later responses get higher IDs.
        """
        schema = struct(requests.schema, answer_id=LONG, status=INT, body=TEXT)

        def fetch_responses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            arrow_schema = to_arrow_schema(schema)
            for batch in batches:
                for row in batch.to_pylist():
                    status, body = self._send_patiently(
                        Request(row["url"], headers, timeout, row.get("payload"))
                    )
                    response = {
                        "answer_id": time.time_ns(),
                        "status": status,
                        "body": body,
                    }
                    yield pa.RecordBatch.from_pylist([row | response], arrow_schema)

        responses = requests.repartition(
            self.connections, *requests.columns
        ).mapInArrow(fetch_responses, schema)
        return _validate_responses(responses, validator)

    def _send_patiently(self, request: Request) -> Response:
        for attempt in range(self.attempts - 1):
            status, body = self.send(request)
            if (
                status not in (None, HTTPStatus.TOO_MANY_REQUESTS)
                and status < HTTPStatus.INTERNAL_SERVER_ERROR
            ):
                return status, body
            time.sleep(self.first_pause * 2**attempt)
        return self.send(request)


def outcome(success_label: str) -> Column:
    """Build the `outcome` column: `success_label` if the response has a valid body, otherwise the failure reason."""
    return (
        F.when(F.col("body").isNotNull(), success_label)
        .when(F.col("answer_id").isNull(), "no_answer")
        .when(F.col("status").isNull(), "timeout")
        .when(F.col("status") == 200, "bad_json")
        .otherwise("http_error")
        .alias("outcome")
    )


def _validate_responses(df: DataFrame, validator: BodyCheck) -> DataFrame:
    counted = df.withColumn(
        "records",
        evaluate_once(F.when(F.col("status") == 200, validator("body")).cast("bigint")),
    )
    return counted.withColumn("body", F.when(F.isnotnull("records"), F.col("body")))
