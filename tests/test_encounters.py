"""Tests for the grid used by `enemy_encounters`: shuffle volume, and identical results for any cell size."""

import math
import random
from collections import defaultdict
from itertools import combinations

import pytest

from matchlake.analytics import movement
from tests.support import (
    assert_same_rows,
    events,
    make_position_event,
    collect_sorted_rows,
    shuffle_writes,
)


def generate_random_positions(count, metres, seconds, match_id="m"):
    rng = random.Random(count)
    for n in range(count):
        x, y = (100.0 * rng.randint(-metres, metres) for _ in "xy")
        yield {
            **make_position_event(
                f"p{n % 12}", rng.randint(0, seconds), x, y, team=n % 3
            ),
            "match_id": match_id,
        }


def brute_force_encounters(rows):
    def extract_position(row):
        character = row["character"]
        location = row["character"]["location"]
        return (
            row["match_id"],
            character["name"],
            character["teamId"],
            row["elapsedTime"],
            location["x"],
            location["y"],
        )

    contacts_by_pair = defaultdict(list)
    for a, b in combinations(sorted(map(extract_position, rows)), 2):
        distance = math.dist(a[4:], b[4:])
        if (
            a[0] == b[0]
            and a[1] != b[1]
            and a[2] != b[2]
            and abs(a[3] - b[3]) <= 10
            and distance <= 5_000
        ):
            contacts_by_pair[a[0], a[1], b[1]].append((min(a[3], b[3]), distance / 100))
    return sorted(
        (*pair, len(contacts), *map(min, zip(*contacts)))
        for pair, contacts in contacts_by_pair.items()
    )


def test_shuffle_rows_per_position_are_bounded(spark):
    rows = list(generate_random_positions(1_500, metres=800, seconds=300))
    with shuffle_writes(spark) as shuffle_metrics:
        encounters = collect_sorted_rows(movement.enemy_encounters(events(spark, rows)))
    assert_same_rows(encounters, brute_force_encounters(rows))
    assert shuffle_metrics["rows"] < 5 * len(rows)


@pytest.mark.parametrize("listed", [1, 10])
def test_skewed_matches_keep_all_contacts_with_or_without_finer_grid(
    spark, monkeypatch, listed
):
    monkeypatch.setattr(movement, "_MAX_CELL_ROWS", 20, raising=False)
    monkeypatch.setattr(movement, "_MAX_CROWDED_MATCHES", listed, raising=False)
    rows = [
        *generate_random_positions(600, 200, 60, "packed"),
        *generate_random_positions(200, 400, 60, "busy"),
        *generate_random_positions(15, 40, 30, "quiet"),
    ]
    rows += rows[::7]
    assert_same_rows(
        collect_sorted_rows(movement.enemy_encounters(events(spark, rows))),
        brute_force_encounters(rows),
    )


def test_identical_positions_are_aggregated_before_pairing(spark):
    rows = [
        make_position_event("Ann", 1, team=1),
        make_position_event("Bob", 2, 300, team=2),
    ] * 50_000
    with shuffle_writes(spark) as shuffle_metrics:
        encounters = collect_sorted_rows(movement.enemy_encounters(events(spark, rows)))
    assert encounters == [("m", "Ann", "Bob", 50_000**2, 1.0, 3.0)]
    assert shuffle_metrics["rows"] < 1.1 * len(rows)


def test_deduplicates_events_and_drops_incomplete_positions(spark):
    # These two positions are exactly at the time and distance thresholds, on opposite sides of a grid cell corner.
    ann = make_position_event("Ann", 70, 77_000, -4_000, team=1)
    bob = make_position_event("", 80, 80_000, 0, team=2)
    redelivered_events = [{**ann, "event_seq": 99}] * 2
    extreme_positions = [
        make_position_event("Cy", -0.0, 1e300, team=1),
        make_position_event("Di", 0.0, 1e300, team=2),
    ]
    incomplete_positions = [
        make_position_event(None, 80, 80_000, team=3),
        make_position_event("Ed", 80, 80_000),
        make_position_event("Ed", 80, math.nan, team=3),
        make_position_event("Ed", 80, 80_000, math.inf, team=3),
        {**make_position_event("Ed", 80, 80_000, team=3), "elapsedTime": None},
        {"_T": "LogPlayerPosition"},
    ]
    encounters_df = movement.enemy_encounters(
        events(
            spark,
            [*redelivered_events, bob, bob, *extreme_positions, *incomplete_positions],
        )
    )
    assert collect_sorted_rows(encounters_df) == [
        ("m", "", "Ann", 2, 70.0, 50.0),
        ("m", "Cy", "Di", 1, 0.0, 0.0),
    ]
    assert collect_sorted_rows(movement.enemy_encounters(events(spark, []))) == []
