import math
import random
import re

import pytest

from matchlake.llm.decontamination import (
    MatchingConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    assert_clashing_columns_preserved,
    create_corpus_df,
    replace_random_words,
    edge_case_rows,
    random_text,
    rows_match,
    with_clashing_columns,
)

COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def split_words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(rows, items, config):
    windows = []
    for item_id, text in items:
        words = split_words(text)
        length = min(len(words), config.window_words)
        windows += [
            (item_id, words[n : n + length])
            for n in range(len(words) - length + 1)
            if length
        ]
    vocabulary = {word for _, window in windows for word in window}

    def meets_containment_threshold(candidate, window):
        width = min(len(window), config.shingle_words)
        matches = [
            candidate[n : n + width] == window[n : n + width]
            for n in range(len(window) - width + 1)
        ]
        return len(candidate) == len(window) and sum(matches) >= math.ceil(
            config.min_containment * len(matches)
        )

    for doc_id, text in rows:
        words, hit_positions, matched_ids = split_words(text), set(), set()
        lookahead = 1 if config.min_containment == 1 else config.window_words
        for start in (
            n
            for n in range(len(words))
            if not vocabulary.isdisjoint(words[n : n + lookahead])
        ):
            for item_id, window in windows:
                if meets_containment_threshold(
                    words[start : start + len(window)], window
                ):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
        yield doc_id, len(words), len(hit_positions), sorted(
            matched_ids - {None}
        ), bool(hit_positions)


def test_edge_cases_match_brute_force(spark):
    long_item_words = random_text(1, 30).split()
    duplicate_row_words = edge_case_rows()[-1][1].split()
    items = [
        (1, " ".join(long_item_words)),
        (10, " ".join(long_item_words[5:17])),
        (2, "Short Item, é"),
        (2, "lonely"),
        (None, "item without id"),
        (3, None),
        (4, "?! ..."),
        (5, " ".join(duplicate_row_words[-10:])),
        (6, random_text(2499, 100)),
    ]
    rows = [
        *edge_case_rows(),
        (1, "before " + ",\n".join(long_item_words[3:20]) + " after"),
        (2, " ".join(long_item_words[:9])),
        (3, " ".join(long_item_words[9:18])),
        (4, "SHORT_item-é! short item É lonely lonely"),
        (4, "an item without id"),
        (None, "lonely"),
    ]
    benchmark = with_clashing_columns(
        create_corpus_df(spark, items, "item_id"), "window", "length"
    )
    docs = with_clashing_columns(create_corpus_df(spark, rows), "n_words", "probes")
    expected = list(brute_force_contamination(rows, items, MatchingConfig()))
    assert rows_match(find_contamination(docs, benchmark).select(*COLUMNS), expected)
    assert sum(row[-1] for row in expected) == 7

    clean_docs = drop_contaminated(docs, benchmark)
    assert rows_match(
        clean_docs.select("doc_id", "text"),
        [row for row, expected_row in zip(rows, expected) if not expected_row[-1]],
    )
    assert_clashing_columns_preserved(clean_docs)


@pytest.mark.parametrize(
    "matching",
    [
        MatchingConfig(6, 2, max_filter_bytes=8),
        MatchingConfig(8, 2, min_containment=0.7),
    ],
)
def test_three_word_vocabulary_matches_brute_force(spark, matching):
    rng = random.Random(5)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randint(0, 40)))) for n in range(150)]
    items = [(n, " ".join(rng.choices("abc", k=rng.randint(4, 12)))) for n in range(8)]
    result = find_contamination(
        create_corpus_df(spark, rows),
        create_corpus_df(spark, items, "item_id"),
        matching,
    )
    assert rows_match(
        result.select(*COLUMNS), brute_force_contamination(rows, items, matching)
    )


def test_detects_passage_shared_by_all_documents(spark):
    passage = random_text(3, 12)
    docs = create_corpus_df(
        spark,
        [(n, f"{replace_random_words('a b c', n, 1)} {passage}") for n in range(3000)],
    )
    assert (
        find_contamination(docs, create_corpus_df(spark, [(1, passage)], "item_id"))
        .filter("n_hit = 12")
        .count()
        == 3000
    )


def test_empty_tables(spark):
    assert (
        find_contamination(
            create_corpus_df(spark, []),
            create_corpus_df(spark, [(1, "a b")], "item_id"),
        ).collect()
        == []
    )
    result = find_contamination(
        create_corpus_df(spark, [(1, "a b")]), create_corpus_df(spark, [], "item_id")
    )
    assert rows_match(result.select(*COLUMNS), [(1, 2, 0, [], False)])
