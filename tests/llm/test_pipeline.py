import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from matchlake.scratch import materialize
from tests.llm.support import (
    assert_clashing_columns_preserved,
    create_corpus_df,
    replace_random_words,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import data_folder

LEAKED_TEXT = random_text(77, 12)


@pytest.fixture
def folder(tmp_path):
    labels = {"doc_id": [*range(12), 9003], "quality": pa.array([1] * 13, pa.int32())}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [LEAKED_TEXT]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    high_quality_rows = [
        (n, f"{random_text(n, 150)}\nAll rights reserved") for n in range(12)
    ]
    low_quality_rows = [
        (20 + n, " ### ".join(random_text(20 + n, 300).split())) for n in range(3)
    ]
    rows = [
        *edge_case_rows(),
        *high_quality_rows,
        *low_quality_rows,
        (30, replace_random_words(random_text(0, 150), 1, 1)),
        (31, f"{random_text(31, 80)} {LEAKED_TEXT}"),
    ]
    docs = with_clashing_columns(
        create_corpus_df(spark, rows), "kept", "n_lines"
    ).withColumn("n_chars", F.lit(0).cast("bigint"))
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    ids_by_stage, schema = {}, docs.dtypes
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == schema
        ids_by_stage[name] = sorted(
            row.doc_id for row in docs.fillna(-1).select("doc_id").collect()
        )

    clean_ids = [-1, -1, *range(12), 9003, 9004, 9004, 9005]
    assert (
        ids_by_stage["quality_rules"]
        == ids_by_stage["line_dedup"]
        == sorted([*clean_ids, 30, 31, 9005])
    )
    assert ids_by_stage["near_duplicates"] == sorted([*clean_ids, 31])
    assert ids_by_stage["decontamination"] == clean_ids
    assert docs.filter(
        "contains(text, 'reserved') OR n_chars != length(text) OR kept != 'kept'"
    ).isEmpty()
    assert_clashing_columns_preserved(docs)
    first_chunks = (
        pack(spark, docs, folder)
        .selectExpr("inline(pieces)")
        .filter("start = 0")
        .fillna(-1)
    )
    assert sorted(row.doc_id for row in first_chunks.collect()) == clean_ids


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        schema = pq.read_schema(f"{data_folder('sf0.001')}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
