import hashlib
import random
import re
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlake.llm import queries
from matchlake.llm.arrays import to_text_buffer
from matchlake.llm.bwt import find_repeat_offsets, suffix_array
from matchlake.llm.suffix_dedup import remove_repeated_substrings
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


def find_repeated_windows(sequences, length):
    windows_by_doc = [
        [sequence[n : n + length] for n in range(len(sequence) - length + 1)]
        for sequence in sequences
    ]
    counts = Counter(window for windows in windows_by_doc for window in windows)
    return [
        [n for n, window in enumerate(windows) if counts[window] > 1]
        for windows in windows_by_doc
    ]


def brute_force_suffix_dedup(rows, length):
    encoded_texts = [(text or "").encode() for _, text in rows]
    for (doc_id, _), data, starts in zip(
        rows, encoded_texts, find_repeated_windows(encoded_texts, length)
    ):
        removed_mask = np.zeros(len(data), bool)
        for start in starts:
            removed_mask[start : start + length] = True
        spans = [
            match.span() for match in re.finditer(b"\x01+", removed_mask.tobytes())
        ]
        yield doc_id, len(data), spans, np.frombuffer(data, np.uint8)[
            ~removed_mask
        ].tobytes()


def brute_force_repeated_passages(rows, n_words):
    words_by_doc = [tuple((text or "").encode().lower().split()) for _, text in rows]
    for words, starts in zip(
        words_by_doc, find_repeated_windows(words_by_doc, n_words)
    ):
        repeated_mask = np.zeros(len(words), bool)
        for start in starts:
            repeated_mask[start : start + n_words] = True
        yield [match.span() for match in re.finditer(b"\x01+", repeated_mask.tobytes())]


def assert_matches_brute_force(result, rows, length):
    actual = result.selectExpr(
        "doc_id",
        "n_bytes",
        "transform(removed_spans, s -> array(s.start, s.end))",
        "kept_bytes",
    )
    expected = brute_force_suffix_dedup(rows, length)
    assert rows_match(
        actual,
        (
            (doc_id, n_bytes, list(map(list, spans)), kept_bytes)
            for doc_id, n_bytes, spans, kept_bytes in expected
        ),
    )


@settings(max_examples=200)
@given(
    st.lists(st.text("ab\x00", min_size=1, max_size=30), min_size=1, max_size=8),
    st.integers(1, 13),
    st.integers(1, 60),
)
def test_merged_bwt_repeat_offsets_match_brute_force(texts, length, shard_bytes):
    encoded_texts = [text.encode() for text in texts]
    doc_offsets = accumulate(map(len, encoded_texts), initial=0)
    expected = [
        offset + start
        for offset, starts in zip(
            doc_offsets, find_repeated_windows(encoded_texts, length)
        )
        for start in starts
    ]
    assert (
        find_repeat_offsets(
            to_text_buffer(pa.array(encoded_texts)), length, shard_bytes
        ).tolist()
        == expected
    )


def test_suffixes_are_sorted():
    symbols = [*b"mississippi", 0]
    assert suffix_array(np.array(symbols)).tolist() == sorted(
        range(12), key=lambda start: symbols[start:]
    )


def test_edge_cases_match_brute_force(spark):
    at_threshold = "".join(map(str, range(100, 120)))
    below_threshold = "".join(map(str, range(200, 220)))[:-1]
    rows = [
        *edge_case_rows(),
        (1, f"a{at_threshold}b{below_threshold}c"),
        (2, f"d{below_threshold}e{at_threshold}"),
        (3, "ab" * 31),
        (4, "cd" * 30),
        (5, "z" * 5000),
        (6, at_threshold[:30]),
        (7, at_threshold[30:]),
        (None, random_text(2400, 100)),
    ]
    result = remove_repeated_substrings(
        with_clashing_columns(create_corpus_df(spark, rows), "removed_spans"), length=60
    )
    assert_matches_brute_force(result, rows, 60)
    assert_clashing_columns_preserved(result)


def test_splitting_skewed_anchor_groups_preserves_matches(spark):
    rng = random.Random(1)
    passage = random_text(1, 8)[:50]
    padded_texts = (
        "".join([*rng.choices("xy", k=30), passage, *rng.choices("xy", k=30)])
        for _ in range(150)
    )
    rows = list(
        enumerate(
            [
                *padded_texts,
                *(replace_random_words(random_text(2, 40), n, 2) for n in range(100)),
            ]
        )
    )
    assert_matches_brute_force(
        remove_repeated_substrings(
            create_corpus_df(spark, rows), length=72, max_group_bytes=500
        ),
        rows,
        72,
    )


def test_drops_partial_utf8_characters_from_text(spark):
    result = remove_repeated_substrings(
        create_corpus_df(spark, [(1, "x12345é."), (2, "y12345è."), (3, None)]), length=5
    )
    assert rows_match(
        result.select("text", "kept_bytes"),
        [("x.", b"x\xa9."), ("y.", b"y\xa8."), (None, b"")],
    )


def test_query_matches_brute_force(spark):
    rows = read_parquet_rows("documents", "doc_id", "text", scale="sf0.001")
    reference_rows = brute_force_suffix_dedup(rows, 400)
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in reference_rows
    ]
    passage_word_counts = (
        sum(end - start for start, end in spans)
        for spans in brute_force_repeated_passages(rows, 51)
    )
    expected = [(*row, n_words) for row, n_words in zip(expected, passage_word_counts)]
    assert rows_match(queries.suffix_dedup(spark, data_folder("sf0.001")), expected)


def test_query_reports_passages_below_removal_threshold(spark, tmp_path):
    at_word_threshold = " ".join(f"a{n}" for n in range(51))
    below_word_threshold = " ".join(f"b{n}" for n in range(50))
    texts = [
        f"{random_text(1, 30)} {at_word_threshold}",
        f"{at_word_threshold} {random_text(2, 30)}",
        f"c {below_word_threshold} d",
        f"e {below_word_threshold} f",
        random_text(3, 200),
    ]
    create_corpus_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = queries.suffix_dedup(spark, str(tmp_path)).select(
        "doc_id", "n_removed", "n_passage_words"
    )
    assert rows_match(actual, [(0, 0, 51), (1, 0, 51), (2, 0, 0), (3, 0, 0), (4, 0, 0)])


def test_passage_spans_match_brute_force_without_affecting_removal(spark):
    rng, passage = random.Random(1), random_text(1, 9)
    padded_texts = (
        " ".join([*rng.choices("xyz", k=6), passage, *rng.choices("xyz", k=6)])
        for _ in range(60)
    )
    formatting_variants = ["a b c d e f g h i j k l", "A  b\tc\nd e f g h i j k L m"]
    rows = [
        *edge_case_rows(),
        *enumerate(
            [
                *padded_texts,
                *formatting_variants,
                "on " * 12,
                "off " * 13,
                "tick tock " * 500,
            ]
        ),
    ]
    docs = with_clashing_columns(create_corpus_df(spark, rows), "passage_spans")
    result = remove_repeated_substrings(
        docs, length=120, max_group_bytes=500, passage_words=12
    )
    expected = (
        (doc_id, list(map(list, spans)))
        for (doc_id, _), spans in zip(rows, brute_force_repeated_passages(rows, 12))
    )
    assert rows_match(
        result.selectExpr(
            "doc_id", "transform(passage_spans, s -> array(s.start, s.end))"
        ),
        expected,
    )
    assert_matches_brute_force(result, rows, 120)
    assert_clashing_columns_preserved(result)


def test_empty_input(spark):
    assert remove_repeated_substrings(create_corpus_df(spark, [])).collect() == []


def test_rejects_zero_length(spark):
    with pytest.raises(ValueError):
        remove_repeated_substrings(create_corpus_df(spark, []), length=0)


def test_rejects_zero_passage_words(spark):
    with pytest.raises(ValueError):
        remove_repeated_substrings(create_corpus_df(spark, []), passage_words=0)
