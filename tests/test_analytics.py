"""Tests for edge cases that sample data rarely covers, and brute-force checks of reports that cannot be expressed in SQL."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pytest

from matchlake.analytics import (
    catalogue,
    circles,
    combat,
    loot,
    movement,
    networks,
    operations,
    queries,
    ratings,
)
from matchlake.operators.events import deduplicate
from matchlake.scratch import materialize
from matchlake.session import session_options
from tests.support import (
    ask,
    assert_same_rows,
    documents,
    make_event,
    events,
    make_damage_event,
    make_match_document,
    make_player,
    make_position_event,
    collect_sorted_rows,
    shuffle_writes,
    solve_exact_pagerank,
    table,
)


def test_deduplicate_is_idempotent(spark):
    nan_event = make_position_event("Ann", 1, math.nan)
    duplicate_event = {**make_position_event("Ann", 2, zone=["a", "b"]), "event_seq": 9}
    reordered_zone_event = make_position_event("Ann", 2, zone=["b", "a"])
    deduped_df = deduplicate(
        events(
            spark,
            [
                nan_event,
                nan_event,
                duplicate_event,
                duplicate_event,
                reordered_zone_event,
                {},
                {"killer": {}},
            ],
        )
    )
    expected = [(0, 2, 2), (4, 1, 1), (5, 1, 1), (6, 1, 1), (9, 2, 1)]
    assert (
        collect_sorted_rows(deduped_df, "event_seq", "row_count", "times_logged")
        == expected
    )
    assert (
        collect_sorted_rows(
            deduplicate(materialize(deduped_df)),
            "event_seq",
            "row_count",
            "times_logged",
        )
        == expected
    )


def test_deduplicate_does_not_shuffle_unique_events(spark):
    rng = random.Random(6)
    rows = [
        make_damage_event("Ann", f"victim{i}", damageReason=rng.randbytes(1000).hex())
        for i in range(1000)
    ]
    events_df = materialize(events(spark, [*rows, rows[0]]))
    with session_options(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), shuffle_writes(spark) as shuffle_metrics:
        deduped_df = materialize(deduplicate(events_df))
    assert collect_sorted_rows(deduped_df.groupBy("row_count").count()) == [
        (1, 999),
        (2, 1),
    ]
    assert shuffle_metrics["bytes"] < 200_000


def test_saturated_filter_does_not_merge_distinct_events(spark, monkeypatch):
    monkeypatch.setattr("matchlake.operators.events._FILTER_WORDS", 1)
    deduped_df = deduplicate(
        events(
            spark, [make_damage_event("Ann", f"victim{i % 150}") for i in range(250)]
        )
    )
    assert collect_sorted_rows(deduped_df, "event_seq", "row_count") == [
        (i, 2 if i < 100 else 1) for i in range(150)
    ]


def test_assist_window_bounds_are_inclusive(spark):
    hit_times = {
        "too early": 14.999,
        "first": 15,
        "last": 45,
        "too late": 45.001,
        "Killer": 40,
        "Victim": 40,
    }
    rows = [
        make_damage_event(name, "Victim", hit_time)
        for name, hit_time in hit_times.items()
    ] + [make_damage_event("harmless", "Victim", 40, damage=0)]
    kill_event = make_event(
        "LogPlayerKill", 45, victim=make_player("Victim"), killer={"name": "Killer"}
    )
    assert collect_sorted_rows(
        combat.kill_assists(events(spark, [*rows, kill_event])), "assistant_name"
    ) == [("first",), ("last",)]


def test_replay_frames_interpolate_only_short_gaps_including_across_time_buckets(spark):
    trajectory = [
        (-15, 0),
        (-5, 10),
        (1790, 0),
        (1850, 60),
        (1911, 0),
        (1920, 5),
        (1920, 7),
        (1e300, 0),
    ]
    frames_df = movement.replay_frames(
        events(
            spark,
            [
                {**make_position_event("Ann", 0, x), "elapsedTime": t}
                for t, x in trajectory
            ],
        )
    )
    interpolated_frames = [
        (t, t - 1790.0, t in (1790, 1850)) for t in range(1790, 1851, 10)
    ]
    assert collect_sorted_rows(frames_df, "frame_time", "location_x", "observed") == [
        (-10, 5.0, False),
        *interpolated_frames,
        (1920, 7.0, True),
    ]


def test_safe_zone_exposure_uses_latest_circle_as_of_each_position(spark):
    def make_game_state_event(elapsed_seconds, radius):
        game_state = {
            "elapsedTime": elapsed_seconds,
            "safetyZonePosition": {"x": 0, "y": 0},
            "safetyZoneRadius": radius,
        }
        return make_event("LogGameStatePeriodic", gameState=game_state)

    position_events = [
        make_position_event(name, t, x)
        for name, t, x in [("before", 59, 900), ("at", 60, 900), ("edge", 9_000, 500)]
    ]
    exposure_df = circles.safe_zone_exposure(
        events(
            spark,
            [
                *position_events,
                make_game_state_event(60, 100),
                make_game_state_event(60, 500),
                make_game_state_event(70, math.nan),
            ],
        )
    )
    expected = [("at", 1, 4.0), ("before", 0, None), ("edge", 1, None)]
    assert (
        collect_sorted_rows(exposure_df, "player_name", "with_circle", "farthest_m")
        == expected
    )


def test_enemy_encounters_grid_join_matches_brute_force(spark):
    rng = random.Random(5)
    positions = []
    for i in range(700):
        team, elapsed_seconds = rng.choice([1, 2, 3, None]), 5.0 * rng.randint(-6, 6)
        positions.append(
            (
                f"p{i % 9}",
                team,
                elapsed_seconds,
                *(1e3 * rng.randint(-22, 22) for _ in "xy"),
            )
        )
    positions += positions[:20]
    contacts_by_pair = defaultdict(list)
    for a, b in combinations(positions, 2):
        distance = math.dist(a[3:], b[3:])
        if (
            a[0] != b[0]
            and None not in (a[1], b[1])
            and a[1] != b[1]
            and abs(a[2] - b[2]) <= 10
            and distance <= 5_000
        ):
            contacts_by_pair[min(a[0], b[0]), max(a[0], b[0])].append(
                (min(a[2], b[2]), distance / 100)
            )
    expected = sorted(
        ("m", *pair, len(contacts), *map(min, zip(*contacts)))
        for pair, contacts in contacts_by_pair.items()
    )
    events_df = events(
        spark,
        [
            make_position_event(name, t, x, y, team=team)
            for name, team, t, x, y in positions
        ],
    )
    assert_same_rows(
        collect_sorted_rows(movement.enemy_encounters(events_df)), expected
    )


def test_skirmishes_connect_hits_sharing_a_player_within_max_gap(spark):
    connected_hits = [
        make_damage_event("a", "b", 0),
        make_damage_event("c", "b", 30),
        make_damage_event("c", "d", 60, damage=math.inf),
    ]
    unconnected_hits = [
        make_damage_event("d", "a", 90.001),
        make_damage_event("x", "y", 30),
        make_damage_event("a", "a", 75),
        make_damage_event(None, "d", 75),
    ]
    skirmishes_df = networks.skirmishes(
        events(spark, connected_hits + unconnected_hits)
    )
    expected = [(0, 3, 4, 20.0), (3, 1, 2, 10.0), (4, 1, 2, 10.0)]
    assert (
        collect_sorted_rows(skirmishes_df, "first_seq", "hits", "players", "damage")
        == expected
    )


def test_association_rules_match_brute_force(spark):
    rng = random.Random(6)
    baskets = [set(rng.sample("abcdef", rng.randint(1, 5))) for _ in range(57)] + [
        {"rare", "twin"}
    ] * 3
    support_counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, len(basket) + 1)
        for itemset in combinations(sorted(basket), size)
    )
    expected = {}
    for itemset, count in support_counts.items():
        for item in itemset:
            antecedent = tuple(other for other in itemset if other != item)
            if (
                antecedent
                and count * 20 >= len(baskets)
                and count * 2 >= support_counts[antecedent]
            ):
                expected[antecedent, item, count] = (
                    count
                    / support_counts[antecedent]
                    / (support_counts[(item,)] / len(baskets))
                )
    pickup_events = [
        make_event(
            "LogItemPickup",
            character=make_player(f"p{i}"),
            item={"category": "c", "subCategory": item},
        )
        for i, basket in enumerate(baskets)
        for item in [*basket, *basket, None]
    ]
    rules = loot.loot_association_rules(events(spark, pickup_events)).collect()
    actual = {
        (
            tuple(item[2:] for item in rule.antecedent),
            rule.consequent[2:],
            rule.baskets,
        ): rule.lift
        for rule in rules
    }
    assert (("rare",), "twin", 3) in actual
    assert actual == pytest.approx(expected)


def compute_pairwise_ratings(matches_by_day):
    """Compute reference Elo ratings from each day's list of matches, where a match maps account IDs to placements."""
    elo_ratings = defaultdict(lambda: 1500.0)
    comparison_counts = Counter()
    days_rated = Counter()
    for matches in matches_by_day:
        residuals_by_account = defaultdict(list)
        for placements in matches:
            for account_id, placement in placements.items():
                for opponent_id in (
                    opponent_id
                    for opponent_id in placements
                    if placements[opponent_id] != placement
                ):
                    expected_score = 1 / (
                        1
                        + 10
                        ** ((elo_ratings[opponent_id] - elo_ratings[account_id]) / 400)
                    )
                    residuals_by_account[account_id].append(
                        (placement < placements[opponent_id]) - expected_score
                    )
        for account_id, residuals in residuals_by_account.items():
            elo_ratings[account_id] += 32 * sum(residuals) / len(residuals)
            comparison_counts[account_id] += len(residuals)
            days_rated[account_id] += 1
    return sorted(
        (
            account_id,
            elo_ratings[account_id],
            comparison_counts[account_id],
            days_rated[account_id],
        )
        for account_id in comparison_counts
    )


def test_skill_ratings_match_brute_force(spark):
    rng = random.Random(7)
    matches_by_day = [
        [
            {f"a{i}": i // 4 + rng.randint(0, 1) for i in rng.sample(range(60), size)}
            for size in (50, 6, 2, 1)
        ]
        for _ in range(14)
    ]
    matches_by_day.append([{"tied": 1, "also tied": 1}])
    ignored_players = [
        {"playerId": "ai.1", "winPlace": 1},
        {"playerId": "unplaced"},
        {"winPlace": 2},
    ]
    bodies = {
        "undated": make_match_document(
            "soon",
            [{"playerId": "a1", "winPlace": 1}, {"playerId": "a2", "winPlace": 2}],
        )
    }
    for day, matches in enumerate(matches_by_day):
        for match_index, placements in enumerate(matches):
            players = [
                {"playerId": account_id, "winPlace": placements[account_id] + offset}
                for account_id in placements
                for offset in (9, 0)
            ]
            bodies[f"m{day}-{match_index}"] = make_match_document(
                f"2024-01-{day + 1:02}T23:30:00Z", players + ignored_players
            )
    assert_same_rows(
        collect_sorted_rows(ratings.skill_ratings(documents(spark, **bodies))),
        compute_pairwise_ratings(matches_by_day),
    )


def test_damage_graph_rank_matches_exact_pagerank(spark):
    duplicate_event = {**make_damage_event("a", "b", damage=5), "event_seq": 99}
    ignored_events = [
        make_damage_event("a", "a"),
        make_damage_event(None, "b"),
        make_damage_event("d", "b", damage=0),
        make_damage_event("d", "b", damage=math.nan),
    ]
    valid_events = [
        duplicate_event,
        duplicate_event,
        make_damage_event("a", "b"),
        make_damage_event("c", "b"),
        make_damage_event("a", "c"),
    ]
    ranked_df = networks.damage_graph_rank(events(spark, valid_events + ignored_events))
    edges = [
        ("account.b", "account.a", 15),
        ("account.b", "account.c", 10),
        ("account.c", "account.a", 10),
    ]
    assert dict(collect_sorted_rows(ranked_df, "account_id", "score")) == pytest.approx(
        solve_exact_pagerank(edges), rel=1e-3
    )
    assert collect_sorted_rows(ranked_df, "account_id", "victims") == [
        ("account.a", 2),
        ("account.b", 0),
        ("account.c", 1),
    ]


def test_stratified_sample_has_exact_sizes_and_ignores_row_order(spark, warehouse):
    stratum_sizes = {"isle": 30, "basin": 11, None: 1}
    manifests = [
        {"match_id": f"{map_name}-{i}", "map_name": map_name}
        for map_name, size in stratum_sizes.items()
        for i in range(size)
    ]
    events_df = events(
        spark, [{"match_id": manifest["match_id"]} for manifest in manifests * 2]
    )
    manifests.append({"match_id": "without events", "map_name": "isle"})

    def sample_matches(rows, seed):
        return operations.sample_whole_matches(
            table(spark, "stored_manifests", rows), events_df, warehouse, seed=seed
        )

    sampled_df = sample_matches(manifests, 42)
    assert collect_sorted_rows(sampled_df, "map_name", "stratum_size") == [
        (None, 1),
        *[("basin", 11)] * 2,
        *[("isle", 30)] * 3,
    ]
    assert collect_sorted_rows(warehouse.read("sampled_events"), "match_id") == sorted(
        collect_sorted_rows(sampled_df, "match_id") * 2
    )
    assert (
        collect_sorted_rows(sample_matches(manifests[::-1], 42))
        == collect_sorted_rows(sampled_df)
        != collect_sorted_rows(sample_matches(manifests, 43))
    )


def test_edit_history_orders_by_update_time_and_skips_unchanged_records(spark):
    seconds_per_year = 31_536_000
    edits = [
        (3 * seconds_per_year, "C", []),
        (seconds_per_year, "A", None),
        (2 * seconds_per_year, "A", None),
        (None, None, None),
        (3 * seconds_per_year, "C", [None]),
    ]
    records = [
        {
            "record_id": i,
            "id": 1,
            "updated_at": updated_at,
            "name": name,
            "platforms": platforms,
        }
        for i, (updated_at, name, platforms) in enumerate(edits)
    ]
    history_df = catalogue.game_edit_history(table(spark, "game_records", records))
    expected = [
        (0, 2, ["name", "platforms"]),
        (1, 3, ["name"]),
        (3, None, []),
        (4, 0, ["platforms"]),
    ]
    assert (
        collect_sorted_rows(history_df, "record_id", "previous_record_id", "changed")
        == expected
    )
