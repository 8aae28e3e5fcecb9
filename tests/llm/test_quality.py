import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from matchlake.llm import queries
from matchlake.llm.corpus import read_table
from matchlake.llm.quality import QualityModel, assess_quality, fit_quality_model
from tests.llm.support import (
    assert_clashing_columns_preserved,
    create_corpus_df,
    edge_case_rows,
    get_executed_plan,
    random_text,
    rows_match,
    read_parquet_rows,
    with_clashing_columns,
)
from tests.support import data_folder

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_base_metrics(rows):
    for doc_id, text in rows:
        words = re.findall(WORD_PATTERN, text := text or "")
        lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        n_repeat_words = len(
            {
                n + offset
                for n, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for offset in range(3)
            }
        )
        n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
            words
        ) < 50 or 2 * n_repeat_words > len(words)
        yield doc_id, len(words), sum(map(len, words)), n_symbols, len(lines) - len(
            set(lines)
        ), n_repeat_words, failed


def test_base_metrics_match_brute_force_on_edge_cases(spark):
    repeated_passage = random_text(1, 15)
    rows = [
        *edge_case_rows(),
        (1, "a a a a"),
        (2, "a b"),
        (3, "x <y>\nx <y>\n\n\n \n \nX <y>\nx <y>\r"),
        (4, random_text(2, 49)),
        (5, random_text(2, 50)),
        (6, f"{repeated_passage} {random_text(3, 30)} {repeated_passage}"),
        (7, f"{repeated_passage} {random_text(3, 29)} {repeated_passage}"),
    ]
    docs = with_clashing_columns(create_corpus_df(spark, rows), "score", "kept")
    result = assess_quality(
        docs, fit_quality_model(docs, docs.filter("doc_id IS NULL OR doc_id = 9003"))
    )
    assert rows_match(result.select(*BASE_COLUMNS), compute_base_metrics(rows))
    assert rows_match(
        result.filter("n_words = 0").select("score", "kept").distinct(), [(0.0, False)]
    )
    assert_clashing_columns_preserved(result)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result))


def test_score_is_mean_log_ratio_and_threshold_is_inclusive(spark):
    docs = create_corpus_df(spark, [(1, "good good"), (2, "junk junk")])
    model = fit_quality_model(docs, docs.filter("doc_id = 1"), smoothing=1)
    # Expected counts are 1 per unigram and 0.5 per bigram, so the log ratios sum to
    # 2 * ln(3/2) + ln(2/1.5) for document 1 and 2 * ln(1/2) + ln(1/1.5) for document 2.
    scores = dict(assess_quality(docs, model).select("doc_id", "score").collect())
    assert scores == pytest.approx(
        {1: (2 * 0.405 + 0.288) / 3, 2: (2 * -0.693 - 0.405) / 3}
    )
    constant_model = QualityModel((-250,) * 4)
    assert (
        assess_quality(docs, constant_model, min_score=-0.25, min_words=1)
        .filter("kept")
        .count()
        == 2
    )
    assert (
        assess_quality(docs, constant_model, min_score=-0.249, min_words=1)
        .filter("kept")
        .count()
        == 0
    )


def test_held_out_predictions_match_labels(spark):
    docs, labels = (
        read_table(spark, data_folder("sf0.01"), name)
        for name in ("documents", "labels")
    )
    model = fit_quality_model(
        docs, labels.filter("quality = 1 AND doc_id % 2 = 0"), max_trusted=120
    )
    scored_docs = (
        assess_quality(docs, model)
        .filter("NOT base_failed AND doc_id % 2 = 1")
        .join(labels, "doc_id")
    )
    pass_rates = dict(
        scored_docs.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.1


def test_score_filter_drops_nothing_from_clean_corpus(spark):
    docs, labels = (
        read_table(spark, data_folder("sf0.01"), name)
        for name in ("documents", "labels")
    )
    clean_docs = docs.join(labels.filter("quality = 1"), "doc_id")
    scored_docs = assess_quality(
        clean_docs, fit_quality_model(clean_docs, clean_docs.filter("doc_id % 2 = 0"))
    )
    assert scored_docs.filter("NOT base_failed AND NOT kept").count() == 0


def test_query_matches_brute_force(spark):
    expected = compute_base_metrics(read_parquet_rows("documents", "doc_id", "text"))
    assert rows_match(
        queries.quality_rules(spark, data_folder("sf0.01")).select(*BASE_COLUMNS),
        expected,
    )


def test_empty_tables(spark):
    empty_df = create_corpus_df(spark, [])
    docs = create_corpus_df(spark, [(1, random_text(1, 60))])
    assert (
        assess_quality(empty_df, fit_quality_model(empty_df, empty_df)).collect() == []
    )
    assert rows_match(
        assess_quality(docs, fit_quality_model(docs, empty_df)).select("score", "kept"),
        [(0.0, True)],
    )
