"""Test that operators that split large groups produce the same results as simple reference implementations."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from matchlake.functions.numbers import bucket_index
from matchlake.operators import joins
from matchlake.operators.components import connected_components
from matchlake.operators.joins import join_logs_to_matches, filter_wanted_matches
from matchlake.operators.ordered import (
    Ordering,
    exact_median,
    with_preceding_aggregate,
    with_previous,
    with_row_number,
)
from matchlake.operators.pagerank import pagerank
from matchlake.session import session_options
from tests.support import collect_sorted_rows, solve_exact_pagerank


@pytest.fixture(scope="module")
def readings(spark):
    """Return a skewed DataFrame with one hot key, a null key, sparse timestamps and some null values."""
    rng = random.Random(1)
    times = rng.sample(range(-5_000, 5_000), 400)
    rows = [
        (rng.choice(["hot"] * 6 + ["a", None]), t, rng.choice([None, *range(9)]))
        for t in times
    ]
    return spark.createDataFrame(
        [*rows, ("alone", 0, 1)], "key string, t long, value long"
    )


@pytest.fixture(
    params=[[], [100], [1_000, 10]], ids=["no slices", "one level", "two levels"]
)
def ordering(request, spark):
    return Ordering(
        ["key"], ["t"], [bucket_index("t", width) for width in request.param]
    )


@pytest.mark.parametrize("fold", [F.sum, F.max, F.min])
def test_preceding_aggregate_matches_window_aggregate(readings, ordering, fold):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("t")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    actual_df = with_preceding_aggregate(
        readings, ordering, fold, F.col("value"), "so_far"
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        readings.withColumn("so_far", fold("value").over(preceding_window))
    )


def test_previous_row_and_row_number_match_window_functions(readings, ordering):
    window = Window.partitionBy("key").orderBy("t")
    actual_df = with_row_number(
        with_previous(readings, ordering, "value"), ordering, "place"
    )
    expected_df = readings.select(
        "t",
        F.lag("t").over(window),
        F.lag("value").over(window),
        F.row_number().over(window),
    )
    assert collect_sorted_rows(
        actual_df, "t", "previous.t AS before", "previous.value", "place"
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("width", [0.001, 1, 1e9])
def test_median_is_exact(spark, width):
    rng = random.Random(2)
    groups = {
        f"size {n}": [rng.uniform(-9, 9) for _ in range(n)]
        for n in (1, 2, 3, 4, 50, 51)
    }
    groups |= {
        None: [1.0, 1.0, 1.0, 8.0],
        "tied": [5.0] * 6,
        "halves": [0.0] * 3 + [7.0] * 3,
    }
    df = spark.createDataFrame(
        [(key, v) for key, values in groups.items() for v in values],
        "key string, v double",
    )
    medians = dict(
        collect_sorted_rows(exact_median(df, ["key"], "v", bucket_index("v", width)))
    )
    assert medians == pytest.approx(
        {key: statistics.median(values) for key, values in groups.items()}
    )


def test_log_join_distributes_shared_log_across_partitions(spark):
    match_urls = [(f"m{n}", "shared") for n in range(300)] + [
        ("alone", "own"),
        ("lost", "gone"),
        ("bare", None),
    ]
    logs_df = spark.createDataFrame(
        [("shared", "[1]"), ("own", "[]"), ("stray", "[2]")], ["url", "body"]
    )
    joined_df = join_logs_to_matches(
        logs_df,
        spark.createDataFrame(match_urls, ["match_id", "url"]),
        "url",
        matches_per_task=10,
    )
    assert collect_sorted_rows(joined_df) == sorted(
        [("alone", "[]"), *((f"m{n}", "[1]") for n in range(300))]
    )
    assert (
        max(
            count
            for _, count in collect_sorted_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        )
        <= 100
    )


@pytest.mark.parametrize("wanted", ["", "a", "ab", "abc"])
def test_filter_keeps_wanted_matches_at_any_selectivity(spark, wanted):
    df = spark.createDataFrame([(key,) for key in "aabbcc"], ["match_id"])
    matches_df = spark.createDataFrame(
        [(key, key in wanted) for key in "abc"], ["match_id", "wanted"]
    )
    assert collect_sorted_rows(filter_wanted_matches(df, matches_df)) == sorted(
        zip(wanted * 2)
    )


@pytest.fixture
def lobby_rows(spark):
    """Yield 30,000 rows, a third of them from one match, with automatic broadcast joins and AQE disabled."""
    with session_options(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        with session_options(spark, {"spark.sql.shuffle.partitions": "32"}):
            yield spark.range(30_000).selectExpr(
                "IF(id % 3 = 0, 'lobby', string(id % 1500)) AS match_id",
                "id AS event_seq",
            )


def get_partition_sizes(df):
    return [
        count
        for _, count in collect_sorted_rows(df.groupBy(F.spark_partition_id()).count())
    ]


@pytest.mark.parametrize(
    ("how", "others"),
    [("left_semi", "match_id <> '1'"), ("left_anti", "match_id = '1'")],
)
def test_skewed_match_is_split_when_match_list_exceeds_broadcast_limit(
    lobby_rows, monkeypatch, how, others
):
    monkeypatch.setattr(joins, "_MAX_BROADCAST_BYTES", 0)
    sizes = get_partition_sizes(
        joins.filter_by_matches(lobby_rows, lobby_rows.filter(others), how)
    )
    assert sum(sizes) == 29_980 and max(sizes) < 5000


def test_salted_pair_join_distributes_skewed_key_across_partitions(lobby_rows):
    sizes = get_partition_sizes(
        joins.salted_pair_join(
            lobby_rows, lobby_rows.filter("event_seq < 1500"), ["match_id"]
        )
    )
    assert sum(sizes) == 10_000 * 500 + 20_000 and max(sizes) < sum(sizes) / 10


def reference_connected_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return sorted((node, root) for node, root in labels.items() if node != root)


def test_connected_components_match_reference_with_small_edge_batches(spark):
    rng = random.Random(3)
    nodes = [f"n{number}" for number in rng.sample(range(1_000), 300)]
    chain_edges = list(zip(nodes[:120], nodes[1:120]))
    hub_edges = [(nodes[120], node) for node in nodes[121:200]]
    random_edges = [tuple(rng.sample(nodes[200:], 2)) for _ in range(50)]
    edges = [
        *chain_edges,
        *hub_edges,
        *random_edges,
        *random_edges[:5],
        ("é", "é"),
        ("ü", "z"),
    ]
    options = {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    with session_options(spark, options):
        components_df = connected_components(
            spark.createDataFrame(edges, "a string, b string"), edges_in_memory=3
        )
    assert collect_sorted_rows(components_df) == reference_connected_components(edges)


def test_connected_components_support_struct_nodes_and_empty_graph(spark):
    edges = [(("m", 10), ("m", 9)), (("m", -1), ("m", 10)), (("n", 0), ("n", 1))]
    edges_df = spark.createDataFrame(
        edges, "a struct<map string, x long>, b struct<map string, x long>"
    )
    actual = collect_sorted_rows(
        connected_components(edges_df), "node.map", "node.x", "component.x AS least"
    )
    assert actual == [("m", 9, -1), ("m", 10, -1), ("n", 1, 0)]
    assert connected_components(edges_df.limit(0)).count() == 0


@pytest.mark.parametrize("edges_per_task", [1_000, 7], ids=["whole hubs", "split hubs"])
def test_pagerank_matches_exact_solution_within_tolerance(spark, edges_per_task):
    rng = random.Random(4)
    edges = [("hub", f"n{n}", rng.uniform(1, 9)) for n in range(40)]
    edges += [(f"n{n}", f"n{(n * 7 + 3) % 40}", 2.0) for n in range(30)]
    edges += [
        ("n1", "hub", 1.0),
        ("n2", "trap", 1.0),
        ("trap", "door", 1.0),
        ("door", "trap", 1.0),
    ]
    edges_df = spark.createDataFrame(
        edges, "source string, target string, weight double"
    )
    scores = dict(
        collect_sorted_rows(pagerank(edges_df, edges_per_task=edges_per_task))
    )
    assert scores == pytest.approx(solve_exact_pagerank(edges), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_pagerank_returns_no_rows_for_empty_graph(spark):
    assert (
        pagerank(
            spark.createDataFrame([], "source string, target string, weight double")
        ).count()
        == 0
    )


def test_pagerank_rejects_non_finite_weights(spark):
    with pytest.raises(ValueError, match="finite"):
        pagerank(
            spark.createDataFrame(
                [("a", "b", float("inf"))], ["source", "target", "weight"]
            )
        )
