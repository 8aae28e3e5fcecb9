"""Evaluate models on held-out data against simple baselines and check for data leakage."""

import json
import math
import random
import re
import statistics
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from matchlake.models import (
    cheating,
    engines,
    outcomes,
    paths,
    play_styles,
    similar_games,
)
from matchlake.sources.snapshot import Snapshot
from tests.support import (
    ask,
    assert_same_rows,
    data_folder,
    documents,
    make_event,
    events,
    make_damage_event,
    make_match_document,
    make_position_event,
    collect_sorted_rows,
    shuffle_writes,
    table,
)

CUTOFF = "TIMESTAMP '2024-01-22'"
CURRENT_GAMES = "game_records QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, record_id DESC) = 1"


@pytest.fixture(scope="module")
def snapshot(spark):
    return Snapshot(spark, data_folder("sf0.1"))


def compute_auc(labels, scores) -> float:
    labels = np.array(labels)
    ranks = pd.Series(scores, dtype=float).rank()
    positives = labels.sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def check_probabilities(predictions, baseline, auc_tolerance, output_dir):
    """Validate predicted probabilities, AUC relative to the baseline, and saved artifacts.

    Rows in both `predictions` and `baseline` must end with the label followed by a score.
    """
    predictions, baseline = collect_sorted_rows(predictions), sorted(baseline)
    assert [row[:-1] for row in predictions] == [row[:-1] for row in baseline]
    *_, labels, probabilities = zip(*predictions)
    assert all(0 <= probability <= 1 for probability in probabilities)
    assert compute_auc(labels, probabilities) >= max(
        0.5, compute_auc(labels, [row[-1] for row in baseline]) - auc_tolerance
    )
    assert json.loads((output_dir / "metrics.json").read_text())[
        "auc"
    ] == pytest.approx(compute_auc(labels, probabilities))
    assert (output_dir / "model").is_dir()


def test_win_model_matches_survival_time_baseline(snapshot, tmp_path):
    baseline_sql = f"""SELECT match_id, id, win_place = 1, coalesce(time_survived, 0) FROM match_players
                   WHERE win_place IS NOT NULL AND created_at >= {CUTOFF}"""
    predictions_df = outcomes.predict_match_win(snapshot.documents, str(tmp_path))
    check_probabilities(
        predictions_df, ask(snapshot.folder, baseline_sql), 0.05, tmp_path
    )


def test_hit_model_matches_weapon_hit_rate_baseline(snapshot, tmp_path):
    baseline_sql = f"""
        WITH attacks AS (
            SELECT match_id, attackId, weapon.itemId AS weapon_id, event_time < {CUTOFF} AS trains,
                   EXISTS (FROM event_rows d WHERE d._T = 'LogPlayerTakeDamage'
                           AND d.match_id = a.match_id AND d.attackId = a.attackId) AS hit
            FROM unique_events a WHERE _T = 'LogPlayerAttack' AND attackId >= 0
            QUALIFY event_seq = min(event_seq) OVER (PARTITION BY match_id, attackId)
        ), rates AS (SELECT weapon_id, avg(hit::INT) AS rate FROM attacks WHERE trains GROUP BY ALL)
        SELECT match_id, attackId, hit, coalesce(rate, (SELECT avg(hit::INT) FROM attacks WHERE trains))
        FROM attacks LEFT JOIN rates USING (weapon_id) WHERE NOT trains"""
    predictions_df = outcomes.predict_attack_hit(snapshot.events, str(tmp_path))
    check_probabilities(
        predictions_df, ask(snapshot.folder, baseline_sql), 0.03, tmp_path
    )


def test_churn_model_matches_idle_time_baseline_without_leakage(snapshot, tmp_path):
    baseline_sql = f"""
        SELECT account_id, NOT bool_or(created_at >= {CUTOFF} AND created_at < {CUTOFF} + INTERVAL 7 DAYS),
               -epoch(max(created_at) FILTER (WHERE created_at < {CUTOFF})) AS idle
        FROM human_players GROUP BY ALL HAVING idle IS NOT NULL"""
    predictions_df = outcomes.predict_account_churn(snapshot.documents, str(tmp_path))
    check_probabilities(
        predictions_df, ask(snapshot.folder, baseline_sql), 0.08, tmp_path
    )

    pre_cutoff_ids = [
        match_id
        for (match_id,) in ask(
            snapshot.folder,
            f"SELECT match_id FROM match_facts WHERE created_at < {CUTOFF}",
        )
    ]
    pre_cutoff_df = snapshot.documents.where(F.col("match_id").isin(pre_cutoff_ids))
    pre_cutoff_predictions_df = outcomes.predict_account_churn(
        pre_cutoff_df, f"{tmp_path}/blind"
    )
    probabilities = [
        dict(collect_sorted_rows(df, "account_id", "churn_probability"))
        for df in (predictions_df, pre_cutoff_predictions_df)
    ]
    assert probabilities[0] == pytest.approx(probabilities[1])


def test_single_class_training_data_yields_constant_probability(spark, tmp_path):
    documents_df = documents(
        spark,
        early=make_match_document("2024-01-01", [{"winPlace": 2}]),
        late=make_match_document(
            "2024-01-22", [{"winPlace": 1, "kills": -5}, {"winPlace": None}]
        ),
    )
    assert collect_sorted_rows(
        outcomes.predict_match_win(documents_df, str(tmp_path))
    ) == [("late", "p0", True, 1 / 3)]


def test_hit_model_learns_weapon_effect_despite_invalid_and_duplicate_attacks(
    spark, tmp_path
):
    def attack(attack_id, weapon, day, **attacker):
        event = make_event(
            "LogPlayerAttack",
            attackId=attack_id,
            weapon={"itemId": weapon},
            attacker=attacker,
        )
        return {**event, "_D": day}

    train_events = [
        attack(n, "sure" if n % 2 else "wild", "2024-01-02") for n in range(40)
    ]
    holdout_cases = [
        (100, "wild"),
        (101, "sure"),
        (102, "unseen"),
        (104, None),
        (-1, "sure"),
    ]
    holdout_events = [
        attack(key, weapon, "2024-01-25", health=math.nan)
        for key, weapon in holdout_cases
    ]
    damage_events = [
        make_damage_event(None, "Bob", attackId=n) for n in range(1, 102, 2)
    ]
    events_df = events(
        spark,
        [
            *train_events,
            *holdout_events,
            *holdout_events,
            *damage_events,
            attack(106, "sure", "soon"),
        ],
    )
    probabilities = dict(
        collect_sorted_rows(
            outcomes.predict_attack_hit(events_df, str(tmp_path)),
            "attack_id",
            "hit_probability",
        )
    )
    assert set(probabilities) == {100, 101, 102, 104}
    assert (
        probabilities[100]
        < 0.1
        < probabilities[102]
        == probabilities[104]
        < 0.9
        < probabilities[101]
    )


def test_inactive_accounts_are_predicted_to_churn(spark, tmp_path):
    days_played = {"regular": (1, 8, 14, 21, 25), "gone": (1,), "ai.bot": (1,)}
    match_documents = {
        "undated": make_match_document("soon", [{"playerId": "stranger"}, {}])
    }
    for cohort, days in days_played.items():
        players = [{"playerId": f"{cohort}{n}"} for n in range(5)]
        match_documents |= {
            f"{cohort}-{day}": make_match_document(f"2024-01-{day:02}", players)
            for day in days
        }
    predictions_df = outcomes.predict_account_churn(
        documents(spark, **match_documents), str(tmp_path)
    )
    actual = collect_sorted_rows(
        predictions_df, "left(account_id, 4)", "churned", "churn_probability > 0.5"
    )
    assert actual == [("gone", True, True)] * 5 + [("regu", False, False)] * 5


def test_clustering_recovers_four_synthetic_styles_despite_missing_stats(
    spark, tmp_path
):
    style_stats = [
        {},
        {"kills": 9},
        {"walkDistance": 4_000},
        {"rideDistance": 8_000, "kills": None},
    ]
    players = [
        {"playerId": f"{cohort}-{n}", **stats}
        for cohort, stats in enumerate(style_stats)
        for n in range(6)
    ]
    clustered_df = play_styles.cluster_play_styles(
        documents(spark, m=make_match_document("soon", players)), str(tmp_path)
    )
    assignments = set(collect_sorted_rows(clustered_df, "left(account_id, 1)", "style"))
    assert len(assignments) == 4 and {style for _, style in assignments} == {0, 1, 2, 3}


def test_engine_model_learns_summary_terms_and_handles_games_without_features(
    spark, tmp_path
):
    def make_game_record(game_id, summary, engine_id):
        return {
            "record_id": game_id,
            "id": game_id,
            "summary": summary,
            "game_engines": [None, {"id": engine_id}],
        }

    labelled_games = [
        make_game_record(
            n, *(("Räder, Rennen!", 7) if n % 2 else ("swords and spells", -2))
        )
        for n in range(1, 21)
    ]
    games_df = table(
        spark,
        "game_records",
        [
            *labelled_games,
            make_game_record(31, "RÄDER", None),
            {"record_id": 32, "id": 32},
        ],
    )
    predictions = dict(
        collect_sorted_rows(
            engines.predict_game_engine(games_df, str(tmp_path)),
            "id",
            "predicted_engine_id",
        )
    )
    assert predictions.pop(32) in (7, -2)
    assert predictions == {5: 7, 10: -2, 15: 7, 20: -2, 31: 7}


def test_play_style_clusters_are_compact_deterministic_and_match_saved_model(
    snapshot, tmp_path
):
    clustered_df = play_styles.cluster_play_styles(snapshot.documents, str(tmp_path))
    rows = collect_sorted_rows(clustered_df)
    features = np.array([row[1:5] for row in rows])
    styles = np.array([row[5] for row in rows])
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(styles) == {0, 1, 2, 3}
    squared_distances = np.stack(
        [
            ((scaled - scaled[styles == style].mean(axis=0)) ** 2).sum(axis=1)
            for style in range(4)
        ]
    )
    assert (squared_distances.argmin(axis=0) == styles).mean() >= 0.98
    assert (
        squared_distances[styles, np.arange(len(styles))].sum()
        <= 0.7 * (scaled**2).sum()
    )

    rerun_df = play_styles.cluster_play_styles(
        snapshot.documents.repartition(5), f"{tmp_path}/again"
    )
    assert collect_sorted_rows(rerun_df, "account_id", "style") == collect_sorted_rows(
        clustered_df, "account_id", "style"
    )
    assert (
        collect_sorted_rows(
            play_styles.assign_play_styles(clustered_df.drop("style"), str(tmp_path))
        )
        == rows
    )


def test_forecast_beats_last_position_baseline(snapshot, tmp_path):
    baseline_sql = f"""
        SELECT match_id, event_seq, lead(x) OVER w AS next_x, lead(y) OVER w, x, y
        FROM located_positions JOIN unique_events USING (match_id, event_seq) WHERE event_time IS NOT NULL
        WINDOW w AS (PARTITION BY match_id, player_name ORDER BY t, event_seq)
        QUALIFY event_time >= {CUTOFF} AND next_x IS NOT NULL AND lag(x) OVER w IS NOT NULL"""
    baseline = sorted(ask(snapshot.folder, baseline_sql))
    forecast = collect_sorted_rows(
        paths.forecast_next_position(snapshot.events, str(tmp_path))
    )
    assert [row[:4] for row in forecast] == [row[:4] for row in baseline]
    forecast_error, baseline_error = (
        statistics.median(math.dist(row[2:4], row[4:]) for row in rows)
        for rows in (forecast, baseline)
    )
    assert forecast_error <= 0.7 * baseline_error
    assert all(math.isfinite(value) for row in forecast for value in row[4:])


def test_next_position_does_not_leak_into_forecast(spark, tmp_path):
    train_events = [
        make_position_event("Ann", 20 * n, 900 * n, 10 * n * n) for n in range(30)
    ]

    def forecast_x(next_time, next_x):
        positions = [
            make_position_event("Bob", 0, 0),
            make_position_event("Bob", 20, 700),
            make_position_event("Bob", next_time, next_x),
        ]
        events_df = events(
            spark, train_events + [{**row, "_D": "2024-01-23"} for row in positions]
        )
        return (
            paths.forecast_next_position(events_df, f"{tmp_path}/{next_time}")
            .first()
            .predicted_x
        )

    assert (
        forecast_x(40, 1_400)
        == pytest.approx(forecast_x(75, -9_000))
        == pytest.approx(1_400, rel=0.05)
    )


def test_forecast_training_ignores_game_states_after_cutoff(spark, tmp_path):
    train_events = [
        make_position_event("Ann", 20 * n, 900 * n + 300 * (n % 3), 10 * n * n)
        for n in range(30)
    ]
    holdout_events = [
        {
            **make_position_event("Bob", 20 * n, 700 * n),
            "match_id": "later",
            "_D": "2024-01-23",
        }
        for n in range(3)
    ]
    game_state = {
        "elapsedTime": 0,
        "poisonGasWarningPosition": {"x": 9e4, "y": 0},
        "poisonGasWarningRadius": 100,
    }
    post_cutoff_event = {
        **make_event("LogGameStatePeriodic", gameState=game_state),
        "_D": "2024-01-25",
    }
    without_state, with_state = (
        collect_sorted_rows(
            paths.forecast_next_position(
                events(spark, train_events + holdout_events + extra),
                f"{tmp_path}/{len(extra)}",
            )
        )
        for extra in ([], [post_cutoff_event])
    )
    assert_same_rows(with_state, without_state)


def test_engine_model_beats_majority_class_baseline(snapshot, tmp_path):
    first_engine_sql = "[e.id FOR e IN game_engines IF e.id IS NOT NULL][1]"
    game_labels = ask(
        snapshot.folder, f"SELECT id, {first_engine_sql} FROM {CURRENT_GAMES}"
    )
    train_counts = Counter(
        engine for game_id, engine in game_labels if engine is not None and game_id % 5
    )
    predictions = collect_sorted_rows(
        engines.predict_game_engine(snapshot.games, str(tmp_path))
    )
    assert [row[:2] for row in predictions] == sorted(
        row for row in game_labels if row[1] is None or not row[0] % 5
    )
    assert {prediction for *_, prediction in predictions} <= set(train_counts)
    holdout = [
        (engine, prediction)
        for _, engine, prediction in predictions
        if engine is not None
    ]
    accuracy = statistics.mean(engine == prediction for engine, prediction in holdout)
    assert (
        accuracy
        >= statistics.mean(
            engine == train_counts.most_common(1)[0][0] for engine, _ in holdout
        )
        + 0.1
    )
    assert json.loads((tmp_path / "metrics.json").read_text())[
        "accuracy"
    ] == pytest.approx(accuracy)


def brute_force_nearest_neighbours(catalogue, sampled_ids):
    """Yield up to five nearest neighbours per sampled game by comparing it with every other game.

    Each result is (game ID, rank, neighbour ID, cosine similarity).
    """
    terms_by_game = {
        game_id: {*re.findall(r"[^\W_]+", (summary or "").lower())}
        | {
            (field_index, e["id"])
            for field_index, entries in enumerate(array_fields)
            for e in entries or ()
            if e and e["id"] is not None
        }
        for game_id, summary, *array_fields in catalogue
    }
    doc_frequency = Counter(term for terms in terms_by_game.values() for term in terms)
    get_squared_idf = {
        term: math.log1p(len(terms_by_game) / count) ** 2
        for term, count in doc_frequency.items()
    }.get
    norms = {
        game_id: math.sqrt(sum(map(get_squared_idf, terms)))
        for game_id, terms in terms_by_game.items()
    }
    for game_id in sorted(sampled_ids):
        dot_products = {
            other_id: sum(map(get_squared_idf, terms_by_game[game_id] & terms))
            for other_id, terms in terms_by_game.items()
            if other_id != game_id
        }
        ranked = sorted(
            (-round(dot / norms[game_id] / norms[other_id], 9), other_id)
            for other_id, dot in dot_products.items()
            if dot
        )
        yield from (
            (game_id, rank, other_id, -negated_score)
            for rank, (negated_score, other_id) in enumerate(ranked[:5], 1)
        )


@pytest.mark.parametrize(("times", "shard_size"), [(1, 300), (10, 4096)])
def test_recommendations_match_brute_force_search(spark, snapshot, times, shard_size):
    catalogue = ask(
        snapshot.folder,
        f"SELECT id, summary, platforms, game_engines FROM {CURRENT_GAMES} ORDER BY id",
    )
    rng = random.Random(4)
    words = [word for game in catalogue for word in (game[1] or "").split()]
    for n, (_, summary, *array_fields) in enumerate(catalogue * (times - 1)):
        catalogue.append(
            (
                -1 - n,
                " ".join(rng.choices(words, k=len((summary or "").split()))),
                *array_fields,
            )
        )
    games_df = table(
        spark,
        "game_records",
        (
            dict(zip(("id", "summary", "platforms", "game_engines"), g))
            for g in catalogue
        ),
    )
    recommendations_df = similar_games.recommend_similar_games(
        games_df, shard_size=shard_size
    )
    recommendations = collect_sorted_rows(
        recommendations_df, "id", "rank", "similar_id", "score"
    )
    assert {game_id for game_id, *_ in recommendations} == {
        game[0] for game in catalogue
    }
    sampled_ids = {game[0] for game in rng.sample(catalogue, 400 // times)}
    assert_same_rows(
        [row for row in recommendations if row[0] in sampled_ids and row[1]],
        list(brute_force_nearest_neighbours(catalogue, sampled_ids)),
    )


def test_recommendations_cover_all_games_when_identical_games_span_shards(spark):
    identical_games = [{"id": n, "summary": "the same words"} for n in range(41)]
    unmatched_games = [
        {"id": 100, "summary": "unique"},
        {"id": 101, "platforms": [None, {"id": None}]},
    ]
    games_df = table(spark, "game_records", identical_games + unmatched_games)
    recommendations_df = similar_games.recommend_similar_games(
        games_df, per_game=3, shard_size=8
    )
    expected = [(n, rank, 1.0) for n in range(41) for rank in (1, 2, 3)]
    assert collect_sorted_rows(recommendations_df, "id", "rank", "score") == [
        *expected,
        (100, None, None),
        (101, None, None),
    ]


def test_more_shards_do_not_inflate_shuffle_or_change_recommendations(spark):
    rng = random.Random(2)
    words = [f"w{n}" for n in range(40)]
    games_df = table(
        spark,
        "game_records",
        ({"id": n, "summary": " ".join(rng.sample(words, 3))} for n in range(240)),
    )
    recommendations, shuffle_row_counts = [], []
    for shard_size in (120, 12):
        with shuffle_writes(spark) as shuffle_metrics:
            recommendations.append(
                collect_sorted_rows(
                    similar_games.recommend_similar_games(
                        games_df, shard_size=shard_size
                    )
                )
            )
        shuffle_row_counts.append(shuffle_metrics["rows"])
    assert (
        recommendations[0] == recommendations[1] and len(recommendations[0]) == 240 * 5
    )
    assert shuffle_row_counts[1] < 1.1 * shuffle_row_counts[0]


def test_cheat_detection_flags_synthetic_cheaters_but_not_snipers(spark):
    rng = random.Random(8)
    rows = [make_damage_event(None, "victim"), make_event("LogPlayerAttack")]
    for name in [
        *(f"fair{n}" for n in range(110)),
        *(f"sniper{n}" for n in range(5)),
        "aimbot",
        "seer",
        "runner",
    ]:
        weapon, baseline_rate = (
            ("rifle", 0.7) if name.startswith("sniper") else ("pistol", 0.1)
        )
        headshot_rate = 0.95 if name == "aimbot" else baseline_rate
        wall_hit_rate = 0.7 if name == "seer" else 0.03
        for n in range(40):
            damage_fields = {
                "damageCauserName": weapon,
                "damageReason": "HeadShot" if rng.random() < headshot_rate else None,
            }
            rows.append(
                make_damage_event(
                    name,
                    "victim",
                    isThroughPenetrableWall=rng.random() < wall_hit_rate,
                    **damage_fields,
                )
            )
            rows.append(
                make_position_event(
                    name,
                    20 * n,
                    n * (60_000 if name == "runner" else 6_000) + rng.random(),
                )
            )
    ranking_df = cheating.detect_cheating_accounts(events(spark, rows))
    expected_flagged = [
        ("account.aimbot", "headshot"),
        ("account.runner", "speed"),
        ("account.seer", "wall_hit"),
    ]
    assert (
        collect_sorted_rows(ranking_df.where("flagged"), "account_id", "main_signal")
        == expected_flagged
    )
    ranks, scores = zip(*collect_sorted_rows(ranking_df, "rank", "score"))
    assert list(ranks) == list(range(1, 119)) and list(scores) == sorted(
        scores, reverse=True
    )


def test_cheat_detection_does_not_flag_skilled_high_volume_player(spark):
    rng = random.Random(10)
    player_profiles = {f"fair{n}": (60, rng.uniform(0.1, 0.4)) for n in range(60)} | {
        "keen": (3_000, 0.4),
        "aimbot": (150, 1),
    }
    rows = [
        make_damage_event(
            name,
            "victim",
            damageReason="HeadShot" if rng.random() < headshot_rate else None,
        )
        for name, (hit_count, headshot_rate) in player_profiles.items()
        for _ in range(hit_count)
    ]
    ranking_df = cheating.detect_cheating_accounts(events(spark, rows))
    assert collect_sorted_rows(ranking_df.where("flagged"), "account_id") == [
        ("account.aimbot",)
    ]
