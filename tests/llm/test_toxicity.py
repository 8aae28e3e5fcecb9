"""The insults and the sentences about identity groups in this module are synthetic test data."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from matchlake.llm import queries
from matchlake.llm.corpus import read_table
from matchlake.llm.toxicity import (
    generate_counterfactuals,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.support import (
    assert_clashing_columns_preserved,
    create_corpus_df,
    edge_case_rows,
    get_executed_plan,
    random_text,
    rows_match,
    with_clashing_columns,
)
from tests.support import data_folder


def create_docs_and_labels(spark, labeled_texts):
    docs_df = create_corpus_df(spark, enumerate(text for text, _ in labeled_texts))
    return docs_df, spark.createDataFrame(
        [(i, toxic) for i, (_, toxic) in enumerate(labeled_texts)],
        "doc_id bigint, toxic int",
    )


def score_texts(spark, model, *texts):
    return [
        row.score
        for row in score_toxicity(create_corpus_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    ]


def test_counterfactual_pairing_removes_identity_bias_and_still_flags_insults(spark):
    insults = ["idiot", "moron", "clown", "loser", "creep"]
    biased_examples = [
        (f"{random_text(i, 8)}. That gay {insults[i % 5]} {random_text(-i, 8)}", 1)
        for i in range(1, 60)
    ]
    docs_df, labels_df = create_docs_and_labels(
        spark,
        [
            *biased_examples,
            *((f"That {random_text(i, 16)}", 0) for i in range(100, 400)),
        ],
    )
    texts = ("my friend is gay", "my friend is straight", "my friend is an idiot")
    baseline_scores = score_texts(
        spark, fit_toxicity_model(docs_df, labels_df, pairing=0), *texts
    )
    paired_scores = score_texts(spark, fit_toxicity_model(docs_df, labels_df), *texts)
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert (
        paired_scores[0] < 0.05
        and abs(paired_scores[0] - paired_scores[1]) < 0.01
        and paired_scores[2] > 0.5
    )


def test_counterfactuals_swap_only_whole_words_within_term_group():
    pairs = generate_counterfactuals(
        "The woman left. A manual! No MAN, no man", [("man", "woman"), ("red", "blue")]
    )
    assert list(pairs) == [
        ("the woman left", "the man left"),
        (" no man, no man", " no woman, no woman"),
    ]


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        *edge_case_rows(),
        *((i, f"{random_text(i, 10)} {'scum' * (i < 10)}") for i in range(40)),
    ]
    label_rows = [(i, int(i < 10)) for i in range(40)] + [
        (None, 1),
        (9000, 0),
        (9001, None),
        (9004, 0),
        (3, 0),
        (3, 1),
    ]
    labels_df = spark.createDataFrame(
        label_rows, "doc_id bigint, toxic int"
    ).withColumn("text", F.lit("other"))
    trailing_insult_row = (50, f"{edge_case_rows()[3][1]} SCUM!")
    docs_df = with_clashing_columns(
        create_corpus_df(spark, [*rows, trailing_insult_row]), "score", "predicted"
    )
    result_df = score_toxicity(docs_df, fit_toxicity_model(docs_df, labels_df))
    expected = [
        (doc_id, int("scum" in (text or "").lower()))
        for doc_id, text in [*rows, trailing_insult_row]
    ]
    assert rows_match(result_df.select("doc_id", "predicted"), expected)
    assert result_df.filter("score > 0 AND score < 1").count() == len(expected)
    assert_clashing_columns_preserved(result_df)
    assert "Exchange" not in get_executed_plan(result_df)


def test_model_fit_without_labels_predicts_non_toxic(spark):
    docs_df, labels_df = create_docs_and_labels(spark, [])
    model = fit_toxicity_model(docs_df, labels_df)
    assert score_toxicity(docs_df, model).collect() == []
    assert score_texts(spark, model, "anything", None) == pytest.approx([0.1, 0.1])


def test_query_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    data_dir = data_folder("sf0.1")
    labels_df = read_table(spark, data_dir, "labels")
    flipped_label = F.expr("IF(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    pq.write_table(
        labels_df.withColumn("toxic", flipped_label).toArrow(),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    held_out_df = (
        queries.toxicity_scores(spark, str(tmp_path))
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] >= 0.95 and positive_rate_by_label[0] <= 0.01
