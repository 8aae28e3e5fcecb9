"""Find benchmark passages in documents by a prefix-filtered set join (Xiao et al., "Efficient Similarity Joins", 2008).

Each benchmark window is a set of word shingles and their offsets, ordered by ascending corpus frequency. A text span
can only meet the containment threshold if it has one of the first few shingles, the window's prefix. For full
containment, the prefix is the single rarest shingle. Only occurrences of prefix shingles are joined. The shingle's
offset gives the candidate's start, which is bounds-checked against the document before the words are compared.

Documents are scanned twice and their full text is never shuffled. The benchmark can be any size: only a size-capped
Bloom filter is broadcast, and the join discards its false positives.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.arrays import (
    WordSpans,
    find_words,
    expand_ranges,
    lengths_to_offsets,
    find_segment_indices,
    shingle_hashes,
    slices,
)
from matchlake.llm.corpus import DOC_KEY, join_doc_results, key_columns, staged
from matchlake.llm.expressions import (
    ascii_lower,
    collect_spans,
    total_span_length,
    to_exact_fraction,
    let,
    ceil_fraction_of,
    spans_or_empty,
)
from matchlake.operators.joins import salted_join
from matchlake.scratch import materialize, materialize_and_measure

# After lowercasing, a word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_PROBES_TYPE = "array<struct<shingle: bigint, position: bigint, context_start: bigint, context: binary>>"

# Returns the word positions and hashes of shingles that may be in a target set (false positives are possible).
_ShingleMatcher = Callable[[WordSpans], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class MatchingConfig:
    """Settings for matching benchmark items against documents.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. It matches a document
    span of the same length that has at least `min_containment` of its shingles at the same offsets; 1 requires an
    exact word match. `max_filter_bytes` caps the size of the broadcast Bloom filter and does not affect the result.
    """

    window_words: int = 10
    shingle_words: int = 5
    min_containment: float = 1.0
    max_filter_bytes: int = 32 << 20

    def __post_init__(self):
        if min(self.window_words, self.shingle_words) < 1:
            raise ValueError("Windows and shingles have at least one word.")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Return `doc_id`, `n_words`, `hit_spans`, `n_hit`, `item_ids` and `contaminated` for each document.

    `hit_spans` holds the word ranges covered by any match, `n_hit` is their total word count, and `item_ids` holds the
    sorted IDs of the matched items. Matching is case-insensitive for A-Z, and ASCII punctuation separates words.

    Null and empty texts in either table have no words. Items with a null ID produce hits but are not listed, and items
    sharing an ID are listed once. Document IDs may be null or duplicated, and each duplicate row gets its own result.
    """
    occurrences = _occurrences(docs, benchmark, matching).withColumn(
        "n_hit", total_span_length(F.col("hit_spans"))
    )
    return occurrences.selectExpr(
        "doc_id",
        "n_words",
        "hit_spans",
        "n_hit",
        "item_ids",
        "n_hit > 0 AS contaminated",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving all input columns."""
    contaminated = _occurrences(docs, benchmark, matching).filter(
        F.size("hit_spans") > 0
    )
    return join_doc_results(docs, contaminated.select(*DOC_KEY).distinct(), "left_anti")


@staged
def _occurrences(
    docs: DataFrame, benchmark: DataFrame, matching: MatchingConfig
) -> DataFrame:
    texts = docs.select(
        "doc_id", *key_columns(), F.col("text").cast("string").alias("text")
    )
    item_windows = materialize(_item_windows(benchmark, matching.window_words))
    shingles, stats = materialize_and_measure(
        _window_shingles(
            item_windows.select("window", "length").distinct(), matching.shingle_words
        ),
        widths=F.collect_set("width"),
        longest=F.max("length"),
    )
    frequencies = materialize(
        _shingle_frequencies(
            texts,
            _build_bloom_matcher(shingles, stats["widths"], matching.max_filter_bytes),
        )
    )
    prefixes = materialize(
        _prefix_shingles(shingles, frequencies, matching.min_containment)
    )
    prefix_matcher = _build_bloom_matcher(
        prefixes, stats["widths"], matching.max_filter_bytes
    )
    scanned = materialize(_scan(texts, prefix_matcher, stats["longest"] or 0))

    probes = scanned.select(*DOC_KEY, "n_words", F.inline("probes"))
    hits = materialize(
        _verify_candidates(
            salted_join(probes, prefixes, frequencies, spread_by=(*DOC_KEY, "position"))
        )
    )
    spans = hits.groupBy(*DOC_KEY).agg(
        collect_spans(F.col("start"), F.col("end")).alias("hit_spans")
    )
    item_hits = salted_join(
        hits.select(*DOC_KEY, "window"),
        item_windows,
        hits.groupBy("window").count(),
        spread_by=DOC_KEY,
    )
    item_ids = item_hits.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    occurrences = scanned.drop("probes").join(
        spans.join(item_ids, list(DOC_KEY)), list(DOC_KEY), "left"
    )
    return occurrences.withColumns(
        {
            "hit_spans": spans_or_empty("hit_spans"),
            "item_ids": F.coalesce("item_ids", F.array()),
        }
    )


def _extract_words(lowercase_text: Column) -> Column:
    return F.regexp_extract_all(lowercase_text, F.lit(_WORD_PATTERN), 0)


def _item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct sliding windows as space-joined strings, with their `length` in words."""
    items = benchmark.select(
        "item_id", _extract_words(ascii_lower(F.col("text"))).alias("words")
    ).filter(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window_words))
    exploded = items.withColumn(
        "first", F.explode(F.sequence(F.lit(1), F.size("words") - length + 1))
    )
    window = F.array_join(F.slice("words", F.col("first"), length), " ")
    return exploded.select(
        "item_id", window.alias("window"), length.alias("length")
    ).distinct()


def _window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per shingle of each window. A window shorter than `shingle_words` yields a single shingle."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = find_words(batch["window"], _SEPARATORS)
            widths = batch["width"].to_numpy()
            for width in np.unique(widths).tolist():
                counts = np.where(
                    widths == width, np.diff(words.offsets) - width + 1, 0
                )
                positions = expand_ranges(words.offsets[:-1], counts)
                row_indices = find_segment_indices(words.offsets, positions)
                rows = batch.take(row_indices).append_column(
                    "offset", pa.array(positions - words.offsets[row_indices])
                )
                yield rows.append_column(
                    "shingle", pa.array(shingle_hashes(words.hashes, width)[positions])
                )

    windows_with_width = windows.withColumn(
        "width", F.least("length", F.lit(shingle_words))
    )
    return windows_with_width.mapInArrow(
        explode_shingles,
        "window string, length int, width int, offset bigint, shingle bigint",
    )


def _build_bloom_matcher(
    shingles: DataFrame, widths: Sequence[int], max_bytes: int
) -> _ShingleMatcher:
    """Build a matcher backed by a broadcast Bloom filter in which each `shingle` sets three bits of one 64-bit block."""
    n_blocks = 1 << max(min(4 * shingles.count(), max_bytes // 8).bit_length() - 1, 0)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    block_masks = (
        shingles.groupBy(F.expr(f"shingle & {n_blocks - 1}"))
        .agg(F.expr(f"bit_or({mask_expr})"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_blocks, np.int64)
    bloom_filter[block_masks[0].to_numpy()] = block_masks[1].to_numpy()
    broadcast_filter = shingles.sparkSession.sparkContext.broadcast(bloom_filter)

    def match_shingles(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        matches = [np.empty((2, 0), np.int64)]
        for width in widths:
            hashes = shingle_hashes(words.hashes, width)
            blocks = broadcast_filter.value.take(hashes & (n_blocks - 1))
            indices = np.flatnonzero(blocks >> (hashes >> 46 & 63) & 1)
            for shift in (52, 58):
                indices = indices[
                    blocks[indices] >> (hashes[indices] >> shift & 63) & 1 == 1
                ]
            indices = indices[
                indices + width
                <= words.offsets[find_segment_indices(words.offsets, indices) + 1]
            ]
            matches.append(np.stack([indices, hashes[indices]]))
        positions, hashes = np.hstack(matches)
        order = np.argsort(positions, kind="stable")
        return positions[order], hashes[order]

    return match_shingles


def _shingle_frequencies(texts: DataFrame, matcher: _ShingleMatcher) -> DataFrame:
    """Count each benchmark shingle's occurrences across the corpus, omitting shingles that never occur."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, hashes = matcher(find_words(batch["text"], _SEPARATORS))
            yield pa.record_batch(list(np.unique_counts(hashes)), ["shingle", "count"])

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle bigint, count bigint"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("count").alias("frequency"))


def _prefix_shingles(
    shingles: DataFrame, frequencies: DataFrame, min_containment: float
) -> DataFrame:
    """Select each window's rarest shingles (allowed mismatches + 1), then drop those absent from the corpus."""
    n_shingles = F.col("length") - F.col("width") + 1
    rank_spec = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("frequency"), "shingle", "offset"
    )
    ranked = shingles.join(frequencies, "shingle", "left").withColumns(
        {
            "rank": F.row_number().over(rank_spec),
            "needed": ceil_fraction_of(n_shingles, to_exact_fraction(min_containment)),
        }
    )
    in_prefix = F.col("rank") <= n_shingles - F.col("needed") + 1
    return ranked.filter(in_prefix & F.col("frequency").isNotNull()).drop(
        "rank", "frequency"
    )


def _scan(
    texts: DataFrame, matcher: _ShingleMatcher, max_window_words: int
) -> DataFrame:
    """Compute each row's `n_words` and `probes`: prefix shingle matches with enough context for any enclosing window."""

    def extract_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch["text"], _SEPARATORS)
            positions, hashes = matcher(words)
            row_indices = find_segment_indices(words.offsets, positions)
            doc_starts = words.offsets[row_indices]
            first_indices = np.maximum(positions - max_window_words + 1, doc_starts)
            last_indices = (
                np.minimum(positions + max_window_words, words.offsets[row_indices + 1])
                - 1
            )
            byte_ranges = zip(
                words.starts[first_indices].tolist(), words.ends[last_indices].tolist()
            )
            contexts = pa.array(
                [words.lowered[start:end] for start, end in byte_ranges], pa.binary()
            )
            probes = pa.StructArray.from_arrays(
                [hashes, positions - doc_starts, first_indices - doc_starts, contexts],
                ["shingle", "position", "context_start", "context"],
            )
            probes_per_row = pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(row_indices, minlength=len(batch))),
                probes,
            )
            rows = batch.drop_columns("text").append_column(
                "n_words", pa.array(np.diff(words.offsets))
            )
            yield rows.append_column("probes", probes_per_row)

    return texts.mapInArrow(
        extract_probes,
        f"{texts.drop('text').schema.toNullable().toDDL()}, n_words bigint, probes {_PROBES_TYPE}",
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Return the `start` and `end` of candidates that are within document bounds and meet the containment threshold."""
    start = F.col("position") - F.col("offset")
    width = F.col("width")
    end = start + F.col("length")
    candidate_words = F.slice(
        _extract_words(F.col("context").cast("string")),
        start - F.col("context_start") + 1,
        F.col("length"),
    )

    def count_matching_shingles(match_flags: Column) -> Column:
        shingle_starts = F.sequence(F.lit(1), F.col("length") - width + 1)
        return F.size(
            F.filter(
                shingle_starts,
                lambda pos: F.array_min(F.slice(match_flags, pos, width)),
            )
        )

    word_matches = F.zip_with(
        candidate_words,
        F.split("window", " "),
        lambda doc_word, window_word: doc_word == window_word,
    )
    is_contained = F.when(
        (start >= 0) & (end <= F.col("n_words")),
        let(word_matches, count_matching_shingles) >= F.col("needed"),
    )
    return candidates.filter(is_contained).select(
        *DOC_KEY, "window", start.alias("start"), end.alias("end")
    )
