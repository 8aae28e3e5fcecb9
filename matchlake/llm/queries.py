"""Queries that run each corpus operator on a folder of tables, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.chunk_dedup import remove_repeated_chunks
from matchlake.llm.corpus import read_table
from matchlake.llm.decontamination import find_contamination
from matchlake.llm.expressions import total_span_length
from matchlake.llm.html_extraction import extract_main_text
from matchlake.llm.jaccard_join import SimilarityConfig, link_similar_documents
from matchlake.llm.line_dedup import remove_common_lines
from matchlake.llm.packing import pack_documents
from matchlake.llm.quality import assess_quality, fit_quality_model
from matchlake.llm.suffix_dedup import remove_repeated_substrings
from matchlake.llm.token_records import (
    read_token_index,
    read_token_records,
    write_token_records,
)
from matchlake.llm.tokenizing import tokenizer_file
from matchlake.llm.toxicity import fit_toxicity_model, score_toxicity
from matchlake.scratch import work_folder


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines that occur in ten or more documents, and return each document's line counts and text digest."""
    cleaned = remove_common_lines(
        read_table(spark, folder, "documents"), min_documents=10
    )
    return cleaned.select("doc_id", "n_lines", "n_dropped", _text_digest())


def harmonic_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into sequences of 2,048 tokens and return the position of each chunk."""
    docs = read_table(spark, folder, "documents")
    sequences = pack_documents(
        docs, tokenizer_file("byte_bpe_50k.json"), end_id=1, capacity=2048
    )

    def with_checksum(chunk: Column) -> Column:
        ids = F.substring("token_ids", 4 * chunk["offset"] + 1, 4 * chunk["length"])
        return chunk.withField("ids_crc32", F.crc32(ids))

    chunks = sequences.select(
        "sequence_id", "size_class", F.inline(F.transform("pieces", with_checksum))
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by 10-grams from benchmark items, and report the matching items."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every 400-byte substring that occurs at least twice, and summarize what remains of each document.

    `n_passage_words` counts the words in repeated passages of over 50 words, including those too short to be removed.
    """
    cleaned = remove_repeated_substrings(
        read_table(spark, folder, "documents"), length=400, passage_words=51
    )
    kept_sha256 = F.sha2("kept_bytes", 256).alias("kept_sha256")
    n_passage_words = total_span_length(F.col("passage_spans")).alias("n_passage_words")
    return cleaned.select(
        "doc_id", "n_bytes", *_removal_counts(), kept_sha256, n_passage_words
    )


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write each document's tokens as binary records, read them back and join their positions from the index."""
    output_dir = work_folder(spark, "tokens")
    write_token_records(
        read_table(spark, folder, "documents"),
        output_dir,
        tokenizer_file("word_bpe_49k.json"),
        end_id=2,
    )
    records = read_token_records(spark, output_dir).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )
    indexed_records = records.join(
        read_token_index(spark, output_dir).select("file", "offset", "start"),
        ["file", "offset"],
    )
    return indexed_records.select("doc_id", "start", "n_tokens", "ids_crc32")


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def chunk_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in repeated passages, and summarize its text after keeping only first occurrences."""
    cleaned = remove_repeated_chunks(read_table(spark, folder, "documents"))
    n_shared = total_span_length(F.col("shared_spans")).alias("n_shared")
    return cleaned.select(
        "doc_id", "n_bytes", n_shared, *_removal_counts(), _text_digest()
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using documents labelled as good as the trusted set."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality_model(
        docs, read_table(spark, folder, "labels").filter("quality = 1")
    )
    return assess_quality(docs, model).drop("text")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. The labels of a quarter of the ids are held out for model evaluation."""
    held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model, threshold=0.3).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate component, using a Jaccard threshold of 0.85 on four-word shingles."""
    return link_similar_documents(
        read_table(spark, folder, "documents"),
        SimilarityConfig(shingle_words=4, threshold=0.85),
    )


def _text_digest() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")


def _removal_counts() -> tuple[Column, Column]:
    spans = F.col("removed_spans")
    return total_span_length(spans).alias("n_removed"), F.size(spans).cast(
        "bigint"
    ).alias("n_spans")
