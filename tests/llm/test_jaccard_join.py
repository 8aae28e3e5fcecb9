import random
from fractions import Fraction
from itertools import combinations

import pytest

from matchlake.llm import jaccard_join, queries
from matchlake.llm.jaccard_join import (
    SimilarityConfig,
    choose_size_boundary,
    drop_near_duplicates,
    group_similar_documents,
    link_similar_documents,
)
from tests.llm.support import (
    assert_clashing_columns_preserved,
    create_corpus_df,
    replace_random_words,
    edge_case_rows,
    random_text,
    rows_match,
    read_parquet_rows,
    with_clashing_columns,
)
from tests.support import data_folder


def brute_force_jaccard_clusters(rows, similarity):
    threshold = Fraction(str(similarity.threshold))
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        width = min(len(words), similarity.shingle_words)
        shingle_sets.append(
            {
                b" ".join(words[n : n + width])
                for n in range(len(words) - width + 1)
                if words
            }
        )
    components = [{n} for n in range(len(rows))]
    n_links = [0] * len(rows)
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and overlap >= threshold * (len(left) + len(right) - overlap):
            n_links[a], n_links[b], merged = (
                n_links[a] + 1,
                n_links[b] + 1,
                components[a] | components[b],
            )
            for member in merged:
                components[member] = merged
    for n, (doc_id, _) in enumerate(rows):
        member_ids = {rows[member][0] for member in components[n]} - {None}
        yield doc_id, len(shingle_sets[n]), min(member_ids, default=None), n_links[n]


def test_edge_cases_chains_and_ties_match_brute_force(spark):
    words = random_text(1, 400).split()
    long_text = edge_case_rows()[3][1]
    rows = [
        *edge_case_rows(),
        *((100 - n, " ".join(words[5 * n : 5 * n + 80])) for n in range(30)),
        (1, " ".join(words[300:323])),
        (2, " ".join(words[300:320])),
        (3, " ".join(words[350:373])),
        (4, " ".join(words[350:369])),
        (5, "Two Words"),
        (6, "two\twords\n"),
        (7, "two words É"),
        (8, "two words é"),
        (None, "two words"),
        (9, replace_random_words(long_text, 1, 500)),
    ]
    similarity = SimilarityConfig(4, 0.85)
    result = link_similar_documents(
        with_clashing_columns(create_corpus_df(spark, rows), "n_links"), similarity
    )
    assert rows_match(result, brute_force_jaccard_clusters(rows, similarity))


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(1, 0.7, boundary=0, block_shingles=4000),
        SimilarityConfig(1, 0.7, boundary=9),
        SimilarityConfig(1, 0.5, subset_size=3, boundary=1000, block_shingles=2000),
    ],
)
def test_links_match_brute_force_across_size_boundaries(spark, similarity):
    rng = random.Random(2)
    rows = [
        (n, " ".join(rng.sample("abcdefghijklmnopqrstuvwx", rng.randint(1, 16))))
        for n in range(300)
    ]
    assert rows_match(
        link_similar_documents(create_corpus_df(spark, rows), similarity),
        brute_force_jaccard_clusters(rows, similarity),
    )


def test_links_large_clusters_of_exact_and_near_duplicates(spark):
    near_duplicates = [
        (n, replace_random_words(random_text(1, 120), n, n % 4)) for n in range(300)
    ]
    exact_duplicates = [(n, random_text(2, 20)) for n in range(1000, 4000)]
    similarity = SimilarityConfig(block_shingles=20_000)
    expected = [
        *brute_force_jaccard_clusters(near_duplicates, similarity),
        *((n, 16, 1000, 2999) for n, _ in exact_duplicates),
    ]
    assert rows_match(
        link_similar_documents(
            create_corpus_df(spark, near_duplicates + exact_duplicates), similarity
        ),
        expected,
    )


def test_grouping_preserves_cross_cluster_links(spark):
    words = random_text(1, 400).split()
    chain = [" ".join(words[10 * n : 10 * n + 120]) for n in range(12)]
    near_duplicates = [
        replace_random_words(text, n, n % 6)
        for text in (chain[0], chain[-1], random_text(2, 120))
        for n in range(90)
    ]
    rows = [*edge_case_rows(), *enumerate([*near_duplicates, *chain])]
    similarity = SimilarityConfig(block_shingles=8000)
    expected = [row[:3] for row in brute_force_jaccard_clusters(rows, similarity)]
    assert rows_match(
        group_similar_documents(create_corpus_df(spark, rows), similarity), expected
    )


def test_grouping_avoids_pairwise_comparison_of_near_duplicates(spark, monkeypatch):
    original_compare = jaccard_join._compare
    probe_counts = []

    def compare_spy(sets, tiles, similarity):
        probe_counts.append(tiles.selectExpr("explode(visitors)").count())
        return original_compare(sets, tiles, similarity)

    monkeypatch.setattr(jaccard_join, "_compare", compare_spy)
    rows = [(n, replace_random_words(random_text(1, 120), n, 1)) for n in range(3000)]
    deduplicated = drop_near_duplicates(
        create_corpus_df(spark, rows), SimilarityConfig(block_shingles=10_000)
    )
    assert rows_match(deduplicated, rows[:1])
    assert probe_counts[0] <= 3 * len(rows)


def test_size_boundary_is_chosen_by_cost(spark):
    def create_sets_df(count, size, n_distinct):
        shingles_expr = (
            f"transform(sequence(1L, {size}), n -> n + id % {n_distinct} * {size})"
        )
        return spark.range(count).selectExpr(
            f"id + {size} * 1000 AS block",
            f"{size} AS size",
            f"{shingles_expr} AS shingles",
        )

    small_high_overlap_sets = create_sets_df(500, 16, 1)
    large_low_overlap_sets = create_sets_df(20, 2048, 10)
    assert (
        choose_size_boundary(
            small_high_overlap_sets.union(large_low_overlap_sets), SimilarityConfig()
        )
        == 16
    )
    assert choose_size_boundary(large_low_overlap_sets, SimilarityConfig()) == 0


def test_keeps_one_row_per_cluster(spark):
    text = random_text(4, 200)
    rows = [
        *edge_case_rows(),
        (None, text),
        (5, replace_random_words(text, 1, 1)),
        (3, replace_random_words(text, 2, 1)),
        (4, text),
    ]
    deduplicated = drop_near_duplicates(
        with_clashing_columns(create_corpus_df(spark, rows), "is_first")
    )
    assert rows_match(
        deduplicated.select("doc_id", "text"), [*edge_case_rows()[:-1], rows[-2]]
    )
    assert_clashing_columns_preserved(deduplicated)


def test_query_matches_brute_force(spark):
    expected = brute_force_jaccard_clusters(
        read_parquet_rows("documents", "doc_id", "text", scale="sf0.001"),
        SimilarityConfig(4, 0.85),
    )
    assert rows_match(
        queries.jaccard_components(spark, data_folder("sf0.001")), expected
    )


def test_empty_input(spark):
    assert link_similar_documents(create_corpus_df(spark, [])).collect() == []
