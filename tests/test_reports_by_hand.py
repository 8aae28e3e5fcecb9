"""Test reports on small inputs against hand-computed results: ties, null groups, duplicates and boundary values."""

import math
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from matchlake.analytics import queries
from matchlake.sources.schemas import TABLES
from tests.support import (
    START_TIME,
    serialize_body,
    assert_same_rows,
    make_asset,
    make_event,
    make_damage_event,
    make_match_document,
    make_player,
    make_position_event,
    collect_sorted_rows,
    sample,
)

NAN = math.nan
ISLE_MATCH_ROWS = [{"match_id": "m", "map_name": "isle", "game_mode": "duo"}]


@pytest.fixture
def check(spark, tmp_path):
    """Check a report on a snapshot of only the given rows. Events are numbered in order and default to match 'm'."""

    def assert_report(query, expected, events=(), **tables):
        tables["telemetry_events"] = [
            {"match_id": "m", "event_seq": n, **row} for n, row in enumerate(events)
        ]
        for name, schema in TABLES.items():
            arrow_table = pa.Table.from_pylist(
                tables.get(name, []), to_arrow_schema(schema)
            )
            pq.write_table(arrow_table, tmp_path / f"{name}.parquet")
        assert_same_rows(collect_sorted_rows(query(spark, str(tmp_path))), expected)

    return assert_report


def duplicate_event(row, event_seq=900):
    return [{**row, "event_seq": event_seq}] * 2


def with_other_match_id(row):
    return {**row, "match_id": "other"}


def make_kill_event(killer, victim, second=0, x=0, y=0):
    return make_event(
        "LogPlayerKill",
        second,
        killer={"name": killer},
        victim=make_player(victim, x, y),
    )


def make_attack_event(name, attack_id=None, weapon=None):
    return make_event(
        "LogPlayerAttack",
        attacker=make_player(name),
        attackId=attack_id,
        weapon={"itemId": weapon},
    )


def make_character_event(tag, name, second=0, zone=None, **fields):
    return make_event(tag, second, character=make_player(name, zone=zone), **fields)


def make_response_rows(key_column, id_column, rows):
    """Build stored response records from (key, status, body) tuples, oldest first."""
    fields = (key_column, "status", "body")
    return [
        {
            id_column: n,
            "fetched_at": START_TIME,
            **dict(zip(fields, (*row[:2], serialize_body(row[2])))),
        }
        for n, row in enumerate(rows)
    ]


def make_match_responses(*documents, **documents_by_id):
    bodies = {f"m{n}": body for n, body in enumerate(documents)} | documents_by_id
    return make_response_rows(
        "match_id", "response_id", [(key, 200, body) for key, body in bodies.items()]
    )


def make_player_stats(*player_ids):
    return [{"playerId": player_id} for player_id in player_ids]


def test_player_match_summary(check):
    rows = [
        make_attack_event("Ann"),
        *duplicate_event(make_damage_event("Ann", "Bob", damage=30)),
        make_damage_event("Ann", "Ann", damage=5),
        make_damage_event(None, "Bob", damage=NAN),
        make_kill_event("Ann", "Bob"),
        make_kill_event("Bob", "Bob"),
        make_character_event("LogItemPickup", "ann"),
        make_character_event("LogItemDrop", "ann"),
        make_position_event("Bob", 1),
        make_position_event(None, 1),
        make_character_event("LogVehicleLeave", "Bob", rideDistance=7.5),
        make_character_event("LogVehicleLeave", "Bob", rideDistance=math.inf),
    ]
    expected = [
        ("m", "Ann", 1, 30.0, 5.0, 1, 0, 0, 0, 0, 0.0),
        ("m", "Bob", 0, 0.0, 30.0, 0, 2, 0, 0, 1, 7.5),
        ("m", "ann", 0, 0.0, 0.0, 0, 0, 1, 1, 0, 0.0),
    ]
    check(queries.player_match_summary, expected, rows)


def test_weapon_accuracy(check):
    shots = [
        make_attack_event("a", 0, "rifle"),
        make_attack_event("a", 0, "pistol"),
        make_attack_event("a", 1, "rifle"),
        make_attack_event("a", 2),
        make_attack_event("a", -1),
    ]
    hits = [
        *duplicate_event(make_damage_event("a", "b", attackId=0)),
        make_damage_event("a", "b", damage=NAN, attackId=0),
        make_damage_event("a", "b", damage=0, attackId=2),
    ]
    unmatched_hits = [
        make_damage_event("a", "b", attackId=-1),
        make_damage_event("a", "b", attackId=7),
        with_other_match_id(make_damage_event("a", "b", attackId=1)),
    ]
    check(
        queries.weapon_accuracy,
        [(None, 1, 1, 1, 1.0, 0.0), ("rifle", 2, 1, 2, 0.5, 10.0)],
        shots + hits + unmatched_hits,
    )


def test_weapon_damage_by_range(check):
    def make_hit(distance_cm, damage, weapon="rifle", **fields):
        return {
            **make_damage_event(
                "a", "b", damage=damage, damageCauserName=weapon, **fields
            ),
            "victim": make_player("b", distance_cm),
        }

    close_range_hits = [
        make_hit(0, 0),
        make_hit(1, 10),
        *duplicate_event(make_hit(2, 20, damageReason="HeadShot")),
        make_hit(2499, 90, damageReason="headshot"),
    ]
    rows = [
        *close_range_hits,
        make_hit(2500, 7),
        make_hit(5100, 1, None),
        make_hit(NAN, 5),
        make_hit(5, NAN),
        make_damage_event(None, "b"),
    ]
    expected = [
        (None, 50, 1, 1.0, 1.0, 0.0),
        ("rifle", 0, 4, 30.0, 15.0, 0.25),
        ("rifle", 25, 1, 7.0, 7.0, 0.0),
    ]
    check(queries.weapon_damage_by_range, expected, rows)


def test_damage_breakdown(check):
    def make_hit(attacker, victim, damage, team=1, damage_type="gun"):
        players = {
            "attacker": make_player(attacker, team=team),
            "victim": make_player(victim, team=team),
        }
        return make_event(
            "LogPlayerTakeDamage",
            damage=damage,
            damageTypeCategory=damage_type,
            **players,
        )

    rows = [
        *duplicate_event(make_hit("a", "b", 1)),
        make_hit("b", "b", 2),
        make_hit("a", "c", 4, None, None),
        make_hit("a", "b", NAN),
    ]
    expected = [
        (0, None, None, None, 4, 15.0, 9.0, 2),
        (1, None, None, None, 1, 8.0, 8.0, 1),
        (1, "isle", None, None, 3, 7.0, 1.0, 2),
        (2, None, None, None, 1, 8.0, 8.0, 1),
        (2, "isle", "duo", None, 3, 7.0, 1.0, 2),
        (3, None, None, "gun", 1, 8.0, 8.0, 1),
        (3, "isle", "duo", None, 1, 4.0, 0.0, 1),
        (3, "isle", "duo", "gun", 2, 3.0, 1.0, 1),
    ]
    check(
        queries.damage_breakdown,
        expected,
        [*rows, with_other_match_id(make_hit("a", "b", 8))],
        stored_manifests=ISLE_MATCH_ROWS,
    )


def test_kill_reconciliation(check):
    reported_kills = [("Ann", 1), ("Ann", 1), ("Bob", 0), ("Cy", 0), ("Di", None)]
    document = make_match_document(
        "", [{"name": name, "kills": kills} for name, kills in reported_kills]
    )
    rows = [
        *duplicate_event(make_kill_event("Ann", "Bob")),
        make_kill_event("Bob", "Bob"),
        make_kill_event("Cy", None),
        make_kill_event("Ed", "Cy"),
        with_other_match_id(make_kill_event("x", "y")),
    ]
    expected = [
        ("m", "Ann", 2, 1, "log_short"),
        ("m", "Bob", 0, 0, "equal"),
        ("m", "Cy", 0, 1, "log_over"),
        ("m", "Di", None, 0, "unreported"),
        ("m", "Ed", None, 1, "unreported"),
    ]
    check(
        queries.kill_reconciliation,
        expected,
        rows,
        match_responses=make_match_responses(m=document, without_events=document),
    )


def test_headshot_outliers(check):
    headshots = [
        make_damage_event(
            "sharp", "v", damageReason="HeadShot", isThroughPenetrableWall=n < 3
        )
        for n in range(20)
    ]
    rows = [
        *headshots,
        *[make_damage_event("blunt", "v")] * 61,
        *[make_damage_event("rare", "v")] * 18,
        *duplicate_event(make_damage_event("rare", "v")),
        make_damage_event(None, "v"),
    ]
    # The baseline headshot rate is 20% (20 of 100 hits).
    expected = [
        ("account.blunt", 61, 0, 0, -12.2 / math.sqrt(9.76), False),
        ("account.sharp", 20, 20, 3, 16 / math.sqrt(3.2), True),
    ]
    check(queries.headshot_outliers, expected, rows)
    check(
        queries.headshot_outliers,
        [("account.sharp", 20, 20, 3, None, False)],
        headshots,
    )


def test_position_heatmap(check):
    null_account_event = make_position_event("x", 0, 5, 5, accountId=None)
    rows = [
        *duplicate_event(make_position_event("a", 0)),
        make_position_event("a", 1, 9999, 9999),
        null_account_event,
        make_position_event("b", 0, 10_000, -1),
    ]
    expected = [
        (None, 0, 0, 1, 1, 1),
        ("isle", 0, 0, 3, 1, 1),
        ("isle", 1, -1, 1, 1, 1),
    ]
    edge_cases = [
        make_position_event("c", 0, NAN),
        with_other_match_id(make_position_event("a", 0)),
    ]
    check(
        queries.position_heatmap,
        expected,
        rows + edge_cases,
        stored_manifests=ISLE_MATCH_ROWS,
    )


def test_player_travel(check):
    # Ann moves 5 m in 10 s, then exactly 50 m in 1 s (the speed limit), then exceeds the limit by 1 cm/s.
    path = [
        (0, 0, 0),
        (10, 9e9, 0),
        (10, 300, 400),
        (11, 5300, 400),
        (12, 10_301, 400),
        (13, NAN, 0),
    ]
    rows = [
        *(make_position_event("Ann", *point) for point in path),
        *duplicate_event(make_position_event("Bob", 0)),
    ]
    check(
        queries.player_travel,
        [("m", "Ann", 4, 1, 55.0, 50.0), ("m", "Bob", 1, 0, 0.0, None)],
        rows,
    )


def test_landing_zone_outcomes(check):
    landings = [
        make_position_event("Ann", 20, zone=["late"]),
        make_position_event("Ann", 10, zone=["port", "b"]),
        make_position_event("Cy", 0, zone=[]),
    ]
    tied_landings = [
        make_position_event("Bob", 0, zone=["port"]),
        make_position_event("Bob", 0, zone=["second"]),
    ]
    pickups = [
        make_character_event("LogItemPickup", "Ann", second)
        for second in (9.999, 10, 130, 130.001)
    ]
    deaths = [
        make_kill_event("x", "Ann", 100),
        make_kill_event("x", "Ann", 130),
        make_kill_event("x", "Bob", 120.001),
        with_other_match_id(make_kill_event("x", "Cy", 1)),
    ]
    rows = [
        *landings,
        *tied_landings,
        *pickups,
        *duplicate_event(make_character_event("LogItemPickup", "Bob", 5)),
        *deaths,
    ]
    check(
        queries.landing_zone_outcomes,
        [("isle", None, 1, 0, 0), ("isle", "port", 2, 1, 3)],
        rows,
        stored_manifests=ISLE_MATCH_ROWS,
    )


def test_zone_transitions(check):
    route = [
        (0, ["a"]),
        (5, ["a"]),
        (6, []),
        (7, ["", "x"]),
        (15, ["b", "x"]),
        (15, ["a"]),
        (45, ["b"]),
        (50, [None]),
    ]
    rows = [make_position_event("Ann", second, zone=zone) for second, zone in route]
    rows += [
        make_position_event("Bob", 0, zone=["a"]),
        *duplicate_event(make_position_event("Bob", 4, zone=["c"])),
    ]
    expected = [
        ("isle", "a", "b", 2, 20.0, 2 / 3),
        ("isle", "a", "c", 1, 4.0, 1 / 3),
        ("isle", "b", "a", 1, 0.0, 1.0),
    ]
    check(queries.zone_transitions, expected, rows, stored_manifests=ISLE_MATCH_ROWS)


def test_vehicle_trips(check):
    def make_vehicle_event(tag, second, vehicle_id, fuel=None, **fields):
        return make_character_event(
            f"LogVehicle{tag}",
            "Ann",
            second,
            vehicle={"vehicleId": vehicle_id, "feulPercent": fuel},
            **fields,
        )

    rows = [
        make_vehicle_event("Leave", 0, "plane", rideDistance=9.0, maxSpeed=NAN),
        make_vehicle_event("Ride", 5, "bike"),
        make_vehicle_event("Ride", 5, "car", 80.0),
        *duplicate_event(
            make_vehicle_event(
                "Leave", 7.5, "boat", 70.0, rideDistance=30.0, maxSpeed=60.0
            )
        ),
        {**make_vehicle_event("Ride", 9, "car"), "_D": "soon"},
    ]
    expected = [
        ("m", 0, "Ann", "no_ride", "plane", None, None, 9.0, None),
        ("m", 1, "Ann", "no_leave", "bike", None, None, None, None),
        ("m", 2, "Ann", "complete", "car", 2.5, 10.0, 30.0, 60.0),
    ]
    check(queries.vehicle_trips, expected, rows)


def test_safe_zone_phases(check):
    def make_state_event(second, x, y, radius):
        circle = {
            "poisonGasWarningPosition": {"x": x, "y": y},
            "poisonGasWarningRadius": radius,
        }
        return make_event(
            "LogGameStatePeriodic", gameState={"elapsedTime": second, **circle}
        )

    rows = [
        make_state_event(0, 0, 0, 9),
        make_state_event(30, 5, 5, 0),
        *duplicate_event(make_state_event(60, 0, 0, 9)),
        make_state_event(90, 300, 400, 9),
        make_state_event(90, 0, 0, 9),
    ]
    expected = [
        ("m", 1, 0.0, 60.0, 2, 0.0, 0.0, 9.0, None),
        ("m", 2, 90.0, 90.0, 1, 300.0, 400.0, 9.0, 5.0),
        ("m", 3, 90.0, 90.0, 1, 0.0, 0.0, 9.0, 5.0),
    ]
    check(queries.safe_zone_phases, expected, rows)


def test_loot_flow(check):
    ammo = {"item": {"category": "ammo"}}
    rows = [
        *duplicate_event(
            make_character_event(
                "LogItemPickup", "a", zone=["port", "port", "", "hill"], **ammo
            )
        ),
        make_character_event("LogItemDrop", "a", zone=["port"], **ammo),
        make_character_event("LogItemDrop", "a", zone=[None, ""]),
        with_other_match_id(make_character_event("LogItemPickup", "a", **ammo)),
        {
            **make_character_event("LogItemPickup", "a", zone=[], **ammo),
            "match_id": "third",
        },
    ]
    expected = [
        (None, None, "ammo", 2, 0, 2, 2),
        ("isle", None, None, 0, 1, -1, 1),
        ("isle", "hill", "ammo", 1, 0, 1, 1),
        ("isle", "port", "ammo", 1, 1, 0, 1),
    ]
    check(queries.loot_flow, expected, rows, stored_manifests=ISLE_MATCH_ROWS)


def test_team_results(check):
    stats = [("b", 1, 50), ("B", 2, 50), (None, None, 99), ("idle", None, None)]
    players = [dict(zip(("name", "kills", "damageDealt"), row)) for row in stats]
    document = make_match_document("", players, [[0, 0, 1, 2, 8], [3], []])
    document["included"][4]["attributes"] = {"won": True, "stats": {"rank": 1}}
    document["included"] += [{"type": "roster", "id": "r0"}, {"type": "roster"}]
    expected = [
        ("m", "r0", 1, True, 4, 3, 3, 199.0, "B"),
        ("m", "r1", None, None, 1, 1, 0, 0.0, None),
        ("m", "r2", None, None, 0, 0, 0, 0.0, None),
    ]
    check(
        queries.team_results, expected, match_responses=make_match_responses(m=document)
    )


def test_player_leaderboard(check):
    stats = [
        ("a", 1, 0, 10),
        ("a", 2, None, None),
        ("b", 2, 9, 1),
        ("c", 3, 9, None),
        ("d", 2, 1, 4),
        ("ai.1", 1, 50, 0),
    ]
    players = [
        dict(zip(("playerId", "winPlace", "kills", "damageDealt"), row))
        for row in stats
    ]
    expected = [
        (None, "a", 1, 0, 0, None, 1),
        ("duo", "a", 2, 1, 0, 10.0, 1),
        ("duo", "b", 1, 0, 9, 1.0, 2),
        ("duo", "c", 1, 0, 9, None, 2),
        ("duo", "d", 1, 0, 1, 4.0, 4),
    ]
    responses = make_match_responses(
        make_match_document("", players, gameMode="duo"),
        make_match_document("", make_player_stats("a", None)),
    )
    check(queries.player_leaderboard, expected, match_responses=responses)


def test_player_name_history(check):
    def make_document(hours, *names):
        players = [{"playerId": "a", "name": name} for name in names] + [
            {"playerId": "ai.1", "name": "bot"}
        ]
        return make_match_document(
            (START_TIME + timedelta(hours=hours)).isoformat(), players
        )

    responses = make_match_responses(
        make_document(0, "Ann"),
        make_document(5, "", "Ann", "second"),
        make_document(5, "ann"),
        make_document(70, "Ann"),
    )
    renamed_at = START_TIME + timedelta(hours=5)
    reverted_at = START_TIME + timedelta(hours=70)
    expected = [
        ("a", 1, "Ann", START_TIME, renamed_at, 2),
        ("a", 2, "ann", renamed_at, reverted_at, 1),
        ("a", 3, "Ann", reverted_at, None, 1),
    ]
    check(queries.player_name_history, expected, match_responses=responses)


def test_retention_cohorts(check):
    responses = make_match_responses(
        make_match_document("2024-01-01T00:00:00Z", make_player_stats("a", "ai.1")),
        make_match_document("2024-01-08T00:30:00+01:00", make_player_stats("a", "b")),
        make_match_document("2024-01-08T00:00:00Z", make_player_stats("c")),
        make_match_document("2024-01-21T23:59:59Z", make_player_stats("a", "c")),
        make_match_document("soon", make_player_stats("d")),
    )
    first_week = date(2024, 1, 1)
    second_week = date(2024, 1, 8)
    expected = [
        (first_week, 0, 2, 2, 1.0),
        (first_week, 2, 1, 2, 0.5),
        (second_week, 0, 1, 1, 1.0),
        (second_week, 1, 1, 1, 1.0),
    ]
    check(queries.retention_cohorts, expected, match_responses=responses)


def test_survival_curves(check):
    outcomes = [
        (0, "shot"),
        (59, None),
        (60, "alive"),
        (180, "fell"),
        (239, "alive"),
        (-1, "shot"),
        (None, "shot"),
    ]
    players = [
        {"timeSurvived": seconds, "deathType": death_type}
        for seconds, death_type in outcomes
    ]
    expected = [
        (None, 0, 1, 1, 0.0),
        ("isle", 0, 5, 1, 0.8),
        ("isle", 1, 3, 0, 0.8),
        ("isle", 3, 2, 1, 0.4),
    ]
    responses = make_match_responses(
        make_match_document("", players, mapName="isle"),
        make_match_document("", players[:1]),
    )
    check(queries.survival_curves, expected, match_responses=responses)


def test_teammate_groups(check):
    responses = make_match_responses(
        make_match_document(
            "", make_player_stats("c", "b", "d", "ai.1"), [[0, 1], [2, 3, 9]]
        ),
        make_match_document(
            "",
            make_player_stats("c", "Z", "e", "ai.1", "f"),
            [[0, 1], [1, 0], [2, 3, 9]],
        ),
    )
    expected = [
        ("Z", "Z", 3),
        ("b", "Z", 3),
        ("c", "Z", 3),
        ("d", "d", 1),
        ("e", "e", 1),
        ("f", "f", 1),
    ]
    check(queries.teammate_groups, expected, match_responses=responses)


def test_kill_hotspots(check):
    # The mean is two kills per cell, so cell (1, 0) is not a hotspot and does not connect its neighbours.
    kills_by_cell = {
        (-1, -1): 3,
        (0, 0): 4,
        (1, 0): 2,
        (2, 0): 3,
        **{(9, y): 1 for y in range(4)},
    }
    rows = [
        make_kill_event("a", "b", 0, 10_000 * x, 10_000 * y + 9999)
        for (x, y), kills in kills_by_cell.items()
        for _ in range(kills)
    ]
    rows += [
        {**rows[8], "event_seq": 8},
        make_kill_event("a", "b", 0, NAN),
        with_other_match_id(make_kill_event("a", "b")),
    ]
    expected = [
        ("isle", -1, -1, 3, 1, 7),
        ("isle", 0, 0, 4, 1, 7),
        ("isle", 2, 0, 3, 2, 3),
    ]
    check(queries.kill_hotspots, expected, rows, stored_manifests=ISLE_MATCH_ROWS)


def test_telemetry_quality_report(check):
    event_sequence = [
        make_position_event("a", 10),
        make_event("", 10),
        make_event(None, 5),
        make_position_event("a", 7, NAN),
        {"_T": " ", "_D": "soon"},
    ]
    rows = [
        *event_sequence,
        *duplicate_event(make_event("LogPlayerPosition", 11)),
        with_other_match_id(make_event("LogWave")),
    ]
    expected = [("m", 7, 1, 2, 1, 2, 2, True), ("other", 1, 0, 0, 0, 0, 0, False)]
    check(
        queries.telemetry_quality_report,
        expected,
        rows,
        stored_manifests=ISLE_MATCH_ROWS,
    )


def test_ingestion_coverage(check):
    responses = [
        ("steam", 200, sample("m", "other", "", "m")),
        ("console", 200, sample("other", "cut")),
        ("steam", 500, sample("x")),
    ]
    samples = make_response_rows("shard", "sample_id", responses)
    samples[1]["fetched_at"] = START_TIME - timedelta(hours=10, seconds=1)
    documents = make_response_rows(
        "match_id", "response_id", [("m", 200, {}), ("m", 503, None), ("cut", 200, "{")]
    )
    expected = [
        ("console", date(2024, 1, 4), 2, 0, 0, 1, 0),
        ("steam", date(2024, 1, 5), 1, 1, 1, 1, 1),
    ]
    tables = {
        "sample_responses": samples,
        "match_responses": documents,
        "stored_manifests": ISLE_MATCH_ROWS,
    }
    check(
        queries.ingestion_coverage,
        expected,
        [make_event("LogWave"), with_other_match_id(make_event("LogWave"))],
        **tables,
    )


def test_service_health(check):
    responses = [
        ("u", 200, "[]"),
        ("u", 200, "{}"),
        ("u", 200, None),
        ("u", 429, "é"),
        ("u", 404, ""),
        ("u", None, None),
    ]
    tables = {
        "telemetry_responses": make_response_rows(
            "telemetry_url", "download_id", responses
        ),
        "match_responses": make_response_rows(
            "match_id", "response_id", responses[1:2]
        ),
    }
    day = date(2024, 1, 5)
    check(
        queries.service_health,
        [("documents", day, 1, 1, 0, 0, 0, 0, 2), ("logs", day, 6, 1, 2, 1, 1, 1, 6)],
        **tables,
    )


def test_stale_manifests(check):
    updated_document = {
        "data": {"attributes": {"mapName": "Isle", "gameMode": "duo"}},
        "included": [make_asset("new")],
    }
    responses = [
        ("m", 200, {"included": [make_asset("old")]}),
        ("m", 200, updated_document),
        ("m", 500, None),
        ("bare", 200, {}),
    ]
    tables = {
        "match_responses": make_response_rows("match_id", "response_id", responses),
        "stored_manifests": [
            *ISLE_MATCH_ROWS,
            {"match_id": "bare", "telemetry_url": "kept"},
        ],
    }
    check(
        queries.stale_manifests,
        [("m", "map_name", "isle", "Isle"), ("m", "telemetry_url", None, "new")],
        **tables,
    )


def test_daily_map_activity(check):
    match_starts = [("isle", 0), ("isle", 0), (None, 0), ("isle", 7)]
    manifests = [
        {
            "match_id": str(n),
            "map_name": name,
            "match_created_at": START_TIME + timedelta(days, hours=13.99),
        }
        for n, (name, days) in enumerate(match_starts)
    ]
    first_day, *inactive_days, last_day = (date(2024, 1, day) for day in range(5, 13))
    expected = [
        (None, first_day, 1, 1, 1 / 3),
        *((None, day, 0, 1, None) for day in inactive_days),
        (None, last_day, 0, 0, 0.0),
    ]
    expected += [
        ("isle", first_day, 2, 2, 2 / 3),
        *(("isle", day, 0, 2, None) for day in inactive_days),
        ("isle", last_day, 1, 1, 1.0),
    ]
    check(
        queries.daily_map_activity,
        expected,
        stored_manifests=[*manifests, {"match_id": "undated", "map_name": "x"}],
    )


def test_platform_engine_counts(check):
    def make_entries(*pairs):
        return [{"id": key, "name": name} for key, name in pairs]

    records = [
        {
            "id": 1,
            "updated_at": 5,
            "platforms": make_entries((7, "pc"), (7, "PC")),
            "game_engines": make_entries((1, "a"), (2, None)),
        },
        {"id": 1, "updated_at": None, "platforms": make_entries((7, "pc"), (8, "old"))},
        {"id": 2, "updated_at": 5, "platforms": make_entries((9, "replaced"))},
        {
            "id": 2,
            "updated_at": 5,
            "platforms": make_entries((7, None)),
            "game_engines": make_entries((1, "z"), (1, "z")),
        },
        {"id": 3, "platforms": make_entries((None, "nameless")), "game_engines": []},
    ]
    expected = [
        (None, None, None, None, 1, 1.0),
        (7, 1, "PC", "z", 2, 1.0),
        (7, 2, "PC", None, 1, 0.5),
    ]
    check(
        queries.platform_engine_counts,
        expected,
        game_records=[{"record_id": n, **row} for n, row in enumerate(records)],
    )
