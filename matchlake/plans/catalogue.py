"""Fetch, build and update the game catalogue."""

import json
import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.errors import MissingSourceError
from matchlake.functions.json_text import explode_json_array, parse_json_fields
from matchlake.operators.games import (
    current_games,
    nested_to_json,
    filter_changed_games,
    with_id_lists,
)
from matchlake.scratch import materialize_and_measure
from matchlake.sources.catalogue_service import CatalogueService
from matchlake.sources.schemas import GAME
from matchlake.storage.warehouse import Change, Warehouse

CATALOGUE_TABLE = "games"
CURRENT_GAMES_TABLE = "current_games"

# The page count is unknown up front, so pages are requested in batches that start at this size and double.
_INITIAL_PAGE_BATCH_SIZE = 16


@dataclass(frozen=True)
class FetchedGames:
    """Result of a paginated fetch.

    `records` and `pages` cover everything up to the end of the list or the first failed page. If a page failed,
    `failed_offset` and `failure` hold its offset and error.
    """

    records: DataFrame
    pages: int
    failed_offset: int | None = None
    failure: str | None = None


def fetch_game_pages(
    spark: SparkSession, service: CatalogueService, limit: int | None = None
) -> FetchedGames:
    """Request each page once, stopping at the first partial or failed page, or after `limit` games."""
    is_last_page = (F.col("outcome") != "ok") | (F.col("records") < service.page_size)
    last_page_agg = F.min(
        F.when(is_last_page, F.struct("page_offset", "outcome", "status"))
    )
    batches, start, last_page = [], 0, None
    while not batches or (last_page is None and start != limit):
        stop = 2 * start + _INITIAL_PAGE_BATCH_SIZE * service.page_size
        stop = stop if limit is None else min(stop, limit)
        batch, metrics = materialize_and_measure(
            service.pages(spark, start, stop), end=F.to_json(last_page_agg)
        )
        batches.append(batch)
        start = stop
        last_page = json.loads(metrics["end"] or "null")
    failed = last_page is not None and last_page["outcome"] != "ok"
    stop = (
        start
        if last_page is None
        else last_page["page_offset"] + (0 if failed else service.page_size)
    )
    pages = reduce(DataFrame.union, batches).filter(F.col("page_offset") < stop)
    json_records = (
        explode_json_array(pages.select("body"), "body")
        .filter("is_object")
        .select("text")
    )
    failure = (
        (stop, f"{last_page['outcome']}, status {last_page.get('status')}")
        if failed
        else ()
    )
    return FetchedGames(
        parse_json_fields(json_records, "text", GAME),
        math.ceil(stop / service.page_size),
        *failure,
    )


def fetch_game_records(
    spark: SparkSession, service: CatalogueService, limit: int | None = None
) -> DataFrame:
    """Fetch all game records, or the first `limit`. Raise if a page fails, to avoid an incomplete catalogue."""
    fetched = fetch_game_pages(spark, service, limit)
    if fetched.failure:
        raise MissingSourceError(
            f"The games from {fetched.failed_offset} on gave {fetched.failure}"
        )
    return fetched.records


def refresh_game_catalogue(
    spark: SparkSession, service: CatalogueService, warehouse: Warehouse
) -> DataFrame:
    """Fetch all games and overwrite the catalogue, unless a page fails or no games are returned.

    Returns a single-row report with the `outcome` ('replaced', 'failed' or 'empty'), fetch metrics and statistics
    for the resulting catalogue.
    """
    fetched = fetch_game_pages(spark, service)
    record_count = (
        fetched.records.count()
        if fetched.failure
        else build_game_catalogue(fetched.records, warehouse)
    )
    metrics = {
        "pages": fetched.pages,
        "records": record_count,
        "failed_offset": fetched.failed_offset,
    }
    games = (
        warehouse.read(CATALOGUE_TABLE)
        if warehouse.exists(CATALOGUE_TABLE)
        else fetched.records.limit(0)
    )
    return games.agg(
        F.lit(
            "failed" if fetched.failure else "replaced" if record_count else "empty"
        ).alias("outcome"),
        *(F.lit(value).cast("bigint").alias(name) for name, value in metrics.items()),
        F.count("*").alias("catalogue_rows"),
        F.count_distinct("id").alias("catalogue_games"),
        F.max("updated_at").alias("newest_update"),
    )


def build_game_catalogue(records: DataFrame, warehouse: Warehouse) -> int:
    """Overwrite the catalogue with `records` and return the row count. Empty input leaves it unchanged."""
    if records.isEmpty():
        return 0
    games = nested_to_json(records.drop("record_id"))
    return warehouse.publish({CATALOGUE_TABLE: Change.overwrite(games)})[
        CATALOGUE_TABLE
    ]


def upsert_game_catalogue(batch: DataFrame, warehouse: Warehouse) -> int:
    """Upsert a batch of records into the current games table and return the number of changed games.

    Only changed games are written. Stale out-of-order updates and replayed batches have no effect.
    """
    games = current_games(with_id_lists(batch))
    if warehouse.exists(CURRENT_GAMES_TABLE):
        games = filter_changed_games(games, warehouse.read(CURRENT_GAMES_TABLE))
    return warehouse.publish({CURRENT_GAMES_TABLE: Change.upsert(games, "id")})[
        CURRENT_GAMES_TABLE
    ]
