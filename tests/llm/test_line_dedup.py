from collections import Counter

from matchlake.llm.line_dedup import keep_bitmaps, remove_common_lines
from tests.llm.support import (
    assert_clashing_columns_preserved,
    create_corpus_df,
    edge_case_rows,
    get_executed_plan,
    rows_match,
    with_clashing_columns,
)


def brute_force_line_dedup(rows, min_documents):
    def normalize(line):
        return line.strip(" \t\n\x0b\x0c\r").encode().lower()

    doc_counts = Counter(
        key
        for _, text in set(rows)
        for key in set(map(normalize, (text or "").split("\n")))
    )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not normalize(line) or doc_counts[normalize(line)] < min_documents
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_edge_cases_match_brute_force(spark):
    long_text = "\n".join(
        "Menu" if n % 7 == 0 or n in (63, 64, 127) else f"line {n}"
        for n in range(20_000)
    )
    rows = [
        *edge_case_rows(),
        (1, "MENU\nÉté\nown\n\n"),
        (2, " menu\t\r\nété\nmenu"),
        (3, "été\n menu"),
        (3, "menu"),
        (None, "first\nmenu\n"),
        (4, long_text),
        (5, "twice\ntwice\ntwice"),
    ]
    result = remove_common_lines(
        with_clashing_columns(create_corpus_df(spark, rows), "n_lines", "keep_bitmap"),
        min_documents=3,
    )
    assert rows_match(
        result.select("doc_id", "text", "n_lines", "n_dropped"),
        brute_force_line_dedup(rows, 3),
    )
    assert_clashing_columns_preserved(result)
    assert not any(
        keyword in get_executed_plan(result)
        for keyword in ("Python", "Arrow", "Broadcast")
    )


def test_document_frequency_threshold_is_inclusive(spark):
    rows = [(n, "ten\nnine" if n else "ten\nten") for n in range(10)]
    result = remove_common_lines(create_corpus_df(spark, [*rows, rows[-1]]))
    assert rows_match(result.select("text"), [("",)] + [("nine",)] * 10)


def test_keep_first_preserves_first_occurrence(spark):
    docs = create_corpus_df(spark, [(None, "a"), (7, "a\nb"), (3, "x\nA\na")])
    result = remove_common_lines(docs, min_documents=2, keep_first=True)
    assert rows_match(
        result.select("doc_id", "text"), [(None, ""), (7, "b"), (3, "x\nA")]
    )


def test_bitmaps_store_only_words_with_dropped_lines(spark):
    long_text = "\n".join("shared" if n == 130 else str(n) for n in range(300))
    bitmaps = keep_bitmaps(
        create_corpus_df(spark, [(1, long_text), (2, "shared"), (3, "clean")]),
        min_documents=2,
    )
    assert rows_match(
        bitmaps.select("doc", "keep_bitmap"), [(1, {2: ~4}), (2, {0: ~1})]
    )


def test_removes_line_shared_by_all_documents(spark):
    docs = spark.range(5000).selectExpr(
        "id AS doc_id", "concat('notice\n', id) AS text"
    )
    assert (
        remove_common_lines(docs)
        .filter("text = string(doc_id) AND n_dropped = 1")
        .count()
        == 5000
    )


def test_empty_input(spark):
    assert remove_common_lines(create_corpus_df(spark, [])).collect() == []
