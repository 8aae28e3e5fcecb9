"""Pipeline that turns raw documents into packed training sequences. This module belongs to `matchlake.llm`.

Each stage takes a session, the previous stage's output, and the directory of input tables. Its result is written as
Parquet to the shared checkpoint directory and read back, so losing an executor recomputes at most one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.corpus import apply_preserving_columns, read_table
from matchlake.llm.decontamination import drop_contaminated
from matchlake.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from matchlake.llm.line_dedup import remove_common_lines
from matchlake.llm.packing import pack_documents
from matchlake.llm.quality import assess_quality, fit_quality_model
from matchlake.llm.tokenizing import tokenizer_file
from matchlake.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and a model fitted on high-quality examples. Null texts are dropped."""
    model = fit_quality_model(
        docs, read_table(spark, sf_dir, "labels").filter("quality = 1")
    )
    return apply_preserving_columns(
        docs, lambda df: assess_quality(df, model).filter("kept")
    )


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents, and update `n_chars`. No rows are dropped."""
    cleaned = apply_preserving_columns(
        docs, lambda df: remove_common_lines(df, min_documents=10)
    )
    return (
        cleaned.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else cleaned
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Documents without words are all kept."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2,048 tokens. Empty input yields no sequences."""
    return pack_documents(
        docs, tokenizer_file("byte_bpe_50k.json"), end_id=1, capacity=2048
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_common_lines),
    ("near_duplicates", drop_near_copies),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed sequences."""
    df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df
