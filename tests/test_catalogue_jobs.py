import json
import re
from urllib.parse import parse_qsl

import pytest

from matchlake.errors import MissingSourceError
from matchlake.plans import catalogue
from matchlake.sources.catalogue_service import CatalogueService, access_token
from matchlake.sources.files import read_game_records
from matchlake.sources.transport import HttpTransport
from tests.support import collect_sorted_rows, table

# Dummy URL and credentials, used only in these tests.
API = "https://games.example.invalid"
CLIENT = "made-up-client"
SECRET = "made-up-secret"
TOKEN = "made-up-token"


def make_paginated_service(
    game_count: int, broken_offset: int | None = None
) -> CatalogueService:
    """Return a service with a stubbed transport that serves `game_count` games and requires the test credentials."""

    def send(request):
        limit, offset = map(
            int, re.search(r"limit (\d+); offset (\d+);", request.payload).groups()
        )
        is_authorized = request.headers == {
            "Client-ID": CLIENT,
            "Authorization": f"Bearer {TOKEN}",
        }
        if (
            not is_authorized
            or request.url != f"{API}/games"
            or offset == broken_offset
        ):
            return 403, None
        return 200, json.dumps(
            [
                {"id": n, "platforms": [{"id": 3}]}
                for n in range(game_count)[offset : offset + limit]
            ]
        )

    return CatalogueService(
        API, CLIENT, TOKEN, HttpTransport(connections=2, send=send), page_size=4
    )


@pytest.mark.parametrize(("wanted", "held"), [(10, 30), (30, 10), (0, 5)])
def test_fetch_paginates_up_to_limit(spark, wanted, held):
    records_df = catalogue.fetch_game_records(
        spark, make_paginated_service(held), wanted
    )
    assert collect_sorted_rows(records_df, "id", "platforms.id AS ids") == [
        (n, [3]) for n in range(min(wanted, held))
    ]


@pytest.mark.parametrize("held", [0, 64, 201])
def test_fetch_without_limit_reads_all_pages(spark, held):
    assert collect_sorted_rows(
        catalogue.fetch_game_records(spark, make_paginated_service(held)), "id"
    ) == [(n,) for n in range(held)]


def test_refresh_overwrites_catalogue_only_after_complete_non_empty_fetch(
    spark, warehouse
):
    services = [
        make_paginated_service(9, broken_offset=4),
        make_paginated_service(6, broken_offset=8),
        make_paginated_service(0),
    ]
    assert [
        collect_sorted_rows(catalogue.refresh_game_catalogue(spark, service, warehouse))
        for service in services
    ] == [
        [("failed", 1, 4, 4, 0, 0, None)],
        [("replaced", 2, 6, None, 6, 6, None)],
        [("empty", 1, 0, None, 6, 6, None)],
    ]


def test_read_game_records_raises_on_empty_file(spark, tmp_path):
    (tmp_path / "games.json").touch()
    with pytest.raises(Exception, match="games.json is not a complete JSON list"):
        read_game_records(spark, str(tmp_path)).collect()


def test_fetch_raises_if_any_page_fails(spark):
    with pytest.raises(
        MissingSourceError, match="from 4 on gave http_error, status 403"
    ):
        catalogue.fetch_game_records(
            spark, make_paginated_service(10, broken_offset=4), 10
        )


def test_credentials_are_exchanged_for_token_without_leaking_in_repr():
    def send(request):
        assert SECRET not in repr(request)
        grant = {
            "client_id": CLIENT,
            "client_secret": SECRET,
            "grant_type": "client_credentials",
        }
        return (
            (200, json.dumps({"access_token": TOKEN}))
            if dict(parse_qsl(request.payload)) == grant
            else (400, None)
        )

    assert access_token(f"{API}/token", CLIENT, SECRET, send) == TOKEN
    assert TOKEN not in repr(make_paginated_service(1))
    with pytest.raises(PermissionError, match="400"):
        access_token(f"{API}/token", CLIENT, "wrong", send)


def test_build_overwrites_catalogue_unless_input_is_empty(spark, tmp_path, warehouse):
    response_path = tmp_path / "games.json"
    platforms = [{"name": "É", "id": 3}, None, {"id": 4}]
    response_path.write_text(
        json.dumps([{"id": 1, "platforms": platforms, "game_engines": []}])
    )
    assert (
        catalogue.build_game_catalogue(
            read_game_records(spark, str(response_path)), warehouse
        )
        == 1
    )
    assert (
        catalogue.build_game_catalogue(table(spark, "game_records", []), warehouse) == 0
    )
    json_rows = collect_sorted_rows(
        warehouse.read("games"), "platforms_json", "game_engines_json"
    )
    assert json_rows == [('[{"id":3,"name":"É"},null,{"id":4}]', "[]")]

    table(spark, "game_records", [{"id": 2}]).drop("platforms").write.parquet(
        str(tmp_path / "narrow")
    )
    catalogue.build_game_catalogue(
        read_game_records(spark, str(tmp_path / "narrow"), "parquet"), warehouse
    )
    assert collect_sorted_rows(warehouse.read("games"), "id") == [(2,)]
    assert "platforms_json" not in warehouse.read("games").columns


@pytest.mark.parametrize("cut", [1, 3])
def test_upsert_keeps_latest_record_regardless_of_batching(spark, warehouse, cut):
    updates = [
        (1, 20, "first"),
        (1, 20, None),
        (2, None, "undated"),
        (1, 10, "late"),
        (1, None, "undated"),
    ]
    updates.append((2, None, "b"))
    records = [
        dict(zip(("record_id", "id", "updated_at", "name"), (n, *update)))
        for n, update in enumerate(updates)
    ]
    for batch in (records[:cut], [], records[cut:]):
        catalogue.upsert_game_catalogue(table(spark, "game_records", batch), warehouse)
    assert (
        catalogue.upsert_game_catalogue(
            table(spark, "game_records", records), warehouse
        )
        == 0
    )
    assert collect_sorted_rows(
        warehouse.read("current_games"), "id", "record_id", "name"
    ) == [(1, 1, None), (2, 5, "b")]
