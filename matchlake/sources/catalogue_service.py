"""Client for the game catalogue API, fetching pages in parallel Spark tasks."""

import json
from collections.abc import Callable
from dataclasses import dataclass, field
from urllib.parse import urlencode

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.json_text import json_array_size
from matchlake.sources.transport import (
    Response,
    HttpTransport,
    Request,
    Transport,
    outcome,
    send_request,
)

# Game record fields to request, using the API's field names.
GAME_FIELDS = "name, platforms.name, game_engines.name, summary, updated_at"


@dataclass(frozen=True)
class CatalogueService:
    """DataFrame client for the game catalogue. Results are lazy: materialize them once to avoid repeat requests."""

    base_url: str
    client_id: str = field(repr=False)
    token: str = field(repr=False)
    transport: Transport = HttpTransport(connections=4)
    page_size: int = 500
    timeout: float = 60

    def pages(self, spark: SparkSession, start: int, stop: int) -> DataFrame:
        """Fetch the games at offsets `start` (inclusive) to `stop` (exclusive), ordered by ID.

        Returns one row per page with `page_offset`, `outcome`, `status`, `records` and `body`.
        """
        limit = F.least(F.lit(self.page_size), stop - F.col("id"))
        payload = F.format_string(
            f"fields {GAME_FIELDS}; sort id asc; limit %d; offset %d;", limit, "id"
        )
        requests = spark.range(start, stop, self.page_size, 1).select(
            F.col("id").alias("page_offset"),
            F.lit(f"{self.base_url}/games").alias("url"),
            payload.alias("payload"),
        )
        headers = {"Client-ID": self.client_id, "Authorization": f"Bearer {self.token}"}
        responses = self.transport.ask(requests, headers, self.timeout, json_array_size)
        return responses.select(
            "page_offset", outcome("ok"), "status", "records", "body"
        )


def access_token(
    token_url: str,
    client_id: str,
    client_secret: str,
    send: Callable[[Request], Response] = send_request,
) -> str:
    """Fetch an access token using the OAuth 2 client credentials grant."""
    form = urlencode(
        {
            "client_id": client_id,
            "client_secret": client_secret,
            "grant_type": "client_credentials",
        }
    )
    status, body = send(Request(token_url, headers={}, timeout=60, payload=form))
    if status != 200:
        raise PermissionError(f"{token_url} gave no token; its status was {status}")
    return json.loads(body)["access_token"]
