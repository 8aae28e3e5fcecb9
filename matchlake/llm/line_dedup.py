"""Remove boilerplate lines shared by many documents, such as menus, licences and notices. Uses only built-in functions.

Line hashes are range-partitioned and sorted by document and position, so each document's first occurrence of a line
is found in one ordered pass. A hash can span several ranges, so even a line present in every document causes no skew.
The result is a compressed keep bitmap per document; the text is not needed again until the bitmaps are applied.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.corpus import DOC_KEY, join_doc_results, keyed_texts, staged
from matchlake.llm.expressions import ascii_lower, let, array_sum
from matchlake.operators.joins import salted_join
from matchlake.scratch import materialize

_WHITESPACE = " \t\n\x0b\x0c\r"
_LINE_HASH_KEY = ("high", "low")


def remove_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Remove common lines from each row's `text`, and add `n_lines`, `n_dropped` and `keep_bitmap`.

    Texts are split on line feeds. Lines are compared after stripping ASCII whitespace and lowercasing A to Z. A line
    of at least `min_chars` characters that occurs in at least `min_documents` documents is dropped everywhere. With
    `keep_first`, its first occurrence in the document with the lowest id is kept.

    A null or empty text counts as one empty line and is left unchanged. A text whose lines are all dropped becomes
    empty. Rows with the same id and text count as one document and share its result; a null id is treated as any other.
    """
    joined = join_doc_results(
        docs, keep_bitmaps(docs, min_documents, min_chars, keep_first)
    )
    bitmap = F.col("keep_bitmap")
    n_dropped = array_sum(
        F.transform(F.map_values(bitmap), lambda word: 64 - F.bit_count(word))
    )
    cleaned_text = F.array_join(
        let(_split_lines(), lambda lines: _filter_lines_by_bitmap(lines, bitmap)), "\n"
    )
    return joined.withColumns(
        {
            "text": F.when(bitmap.isNull(), F.col("text")).otherwise(cleaned_text),
            "n_lines": F.size(_split_lines()).cast("bigint"),
            "n_dropped": F.coalesce(n_dropped, F.lit(0)),
        }
    )


@staged
def keep_bitmaps(
    docs: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Return the key and `keep_bitmap` of each document with at least one dropped line.

    Line `n` is kept if bit `n % 64` of word `n // 64` is set. Words with all bits set are omitted.
    """
    lines = materialize(_line_hashes(docs, min_chars))
    common_lines = materialize(
        _document_frequencies(lines).filter(F.col("n_documents") >= min_documents)
    )
    dropped_lines = salted_join(
        lines,
        common_lines,
        common_lines.select(*_LINE_HASH_KEY, "n_documents"),
        spread_by=DOC_KEY,
    )
    if keep_first:
        dropped_lines = dropped_lines.filter(
            F.struct(*DOC_KEY, "position") != F.col("first")
        )
    bitmap_words = dropped_lines.groupBy(
        *DOC_KEY, F.shiftright("position", 6).alias("word")
    ).agg(F.expr("~bit_or(shiftleft(1L, position % 64))").alias("bits"))
    bitmap = F.map_from_entries(F.sort_array(F.collect_list(F.struct("word", "bits"))))
    return bitmap_words.groupBy(*DOC_KEY).agg(bitmap.alias("keep_bitmap"))


def _split_lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the 128-bit hash, document key and position of each normalized line of at least `min_chars` characters."""
    lines = keyed_texts(docs).select(
        *DOC_KEY, F.posexplode(_split_lines()).alias("position", "line")
    )
    stripped = lines.withColumn("line", F.btrim("line", F.lit(_WHITESPACE))).filter(
        F.length("line") >= min_chars
    )
    normalized = stripped.withColumn("line", ascii_lower(F.col("line")))
    return normalized.select(
        *(F.xxhash64(F.lit(name), "line").alias(name) for name in _LINE_HASH_KEY),
        *DOC_KEY,
        "position"
    )


def _document_frequencies(lines: DataFrame) -> DataFrame:
    """Return each line's document frequency and its `first` occurrence in the corpus."""
    sorted_lines = lines.repartitionByRange(
        *_LINE_HASH_KEY, *DOC_KEY
    ).sortWithinPartitions(*_LINE_HASH_KEY, *DOC_KEY, "position")
    occurrence = F.row_number().over(
        Window.partitionBy(*_LINE_HASH_KEY, *DOC_KEY).orderBy("position")
    )
    first_per_doc = sorted_lines.withColumn("occurrence", occurrence).filter(
        "occurrence = 1"
    )
    first_occurrence = F.min(F.struct(*DOC_KEY, "position"))
    return first_per_doc.groupBy(*_LINE_HASH_KEY).agg(
        F.count("*").alias("n_documents"), first_occurrence.alias("first")
    )


def _filter_lines_by_bitmap(lines: Column, bitmap: Column) -> Column:
    word_indices = F.sequence(F.lit(0), F.shiftright(F.size(lines), 6))
    dense_bitmap = F.transform(
        word_indices,
        lambda word_index: F.coalesce(F.try_element_at(bitmap, word_index), F.lit(-1)),
    )
    return let(
        dense_bitmap,
        lambda words: F.filter(
            lines, lambda _, i: F.bit_get(words[F.shiftright(i, 6)], i % 64) == 1
        ),
    )
