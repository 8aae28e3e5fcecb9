"""Exact substring deduplication of long byte strings (Lee et al., "Deduplicating Training Data", 2022).

A suffix array of the whole corpus would not fit on one machine, so suffixes are first partitioned into groups that
can be searched independently. Every window has an anchor (a minimizer: the minimum hash of its shorter substrings),
and identical windows have identical anchors. Consecutive windows with the same anchor form a chunk.

1. Chunks whose anchor occurs only once contain no repeats. Only their hashes are shuffled.
2. Identical chunks are counted and deduplicated, so searching many copies costs no more than searching two.
3. Each task builds the Burrows-Wheeler transforms of small shards of chunks and merges them (see `bwt`). Repeats are
   the intervals of the merged suffix order whose common prefix is at least one window long.
4. A skewed anchor with too many distinct chunks, such as a short passage in many different contexts, is not searched
   as one group. Its chunks are repartitioned by longer anchors, and ultimately by the whole window.

Word-level repeated passages are found by running the same search over texts in which each word is replaced by a
fixed-width code.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.arrays import (
    GOLDEN,
    change_mask,
    find_words,
    mix64,
    reduce_sliding_windows,
    find_segment_indices,
    split_by_size,
    slices,
    to_text_buffer,
)
from matchlake.llm.bwt import find_repeat_offsets
from matchlake.llm.corpus import DOC_KEY, join_doc_results, keyed_texts, staged
from matchlake.llm.expressions import (
    bytes_outside_spans,
    collect_spans,
    spans_or_empty,
    text_outside_spans,
)
from matchlake.llm.repeats import mark_repeats
from matchlake.operators.joins import salted_join
from matchlake.scratch import materialize, materialize_and_measure
from matchlake.session import repartition_across_cluster

# A segment is identified by its document key and starting byte offset. Chunk offsets are relative to the document.
_SEGMENT_KEY = (*DOC_KEY, "base")
_CHUNK_SCHEMA = "doc bigint, version bigint, base int, start int, size int, fingerprint bigint, digest bigint, copies int"
_SPAN_SCHEMA = "doc bigint, version bigint, start int, size int"
_ENCODED_TEXT_SCHEMA = "doc bigint, version bigint, text binary"
_WHITESPACE = b" \t\n\x0b\x0c\r"
_WORD_CODE_DTYPE = np.dtype("<u4")
_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))
_HASH_BATCH_SIZE = 1 << 15


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = 400,
    max_group_bytes: int = 1 << 18,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove repeated substrings from each row's `text`, and add `n_bytes`, `removed_spans` and `kept_bytes`.

    A byte is removed if it lies in a window of `length` UTF-8 bytes that also occurs elsewhere in the input, including
    overlapping occurrences in the same document. All occurrences are removed, including the first. `removed_spans`
    holds the maximal removed ranges of the original `n_bytes`. `kept_bytes` holds exactly the remaining bytes; `text`
    also drops partial characters left at span boundaries. `max_group_bytes` limits the size of one merge and does not
    affect the result.

    A passage of many short words can be shorter than `length`. Setting `passage_words` adds `passage_spans`: the
    maximal ranges of the original words covered by a repeated window of that many words. These spans are only
    reported and do not affect what is removed. Words are split on whitespace, ASCII-lowercased and compared by 32-bit
    hash, so there are no false negatives and about one pair of words in four billion collides.

    Null, empty and short texts are unchanged. Ids do not affect matching, so null and duplicate ids are allowed. A
    duplicate row counts as a second occurrence of its text.
    """
    if not 0 < length <= 100_000:
        raise ValueError("The length of a repeat lies between 1 and 100,000 bytes.")
    if passage_words is not None and not 0 < passage_words <= 25_000:
        raise ValueError("The length of a passage lies between 1 and 25,000 words.")
    doc_spans = _removed_spans(docs, length, max_group_bytes)
    if passage_words:
        doc_spans = doc_spans.join(
            _passage_spans(docs, passage_words, max_group_bytes), list(DOC_KEY), "full"
        )
    span_columns = {
        name: spans_or_empty(name) for name in doc_spans.columns if name not in DOC_KEY
    }
    docs_with_spans = join_doc_results(docs, doc_spans).withColumns(span_columns)
    text = F.col("text")
    spans = F.col("removed_spans")
    return docs_with_spans.withColumns(
        {
            "n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint"),
            "kept_bytes": bytes_outside_spans(text, spans),
            "text": text_outside_spans(text, spans),
        }
    )


@staged
def _removed_spans(docs: DataFrame, length: int, max_group_bytes: int) -> DataFrame:
    spans = _find_repeats_in_texts(keyed_texts(docs), length, max_group_bytes)
    start = F.col("start")
    return spans.groupBy(*DOC_KEY).agg(
        collect_spans(start, start + F.col("size")).alias("removed_spans")
    )


@staged
def _passage_spans(docs: DataFrame, n_words: int, max_group_bytes: int) -> DataFrame:
    encoded = materialize(
        keyed_texts(docs).mapInArrow(_encode_words, _ENCODED_TEXT_SCHEMA)
    )
    code_width = _WORD_CODE_DTYPE.itemsize
    spans = _find_repeats_in_texts(encoded, n_words * code_width, max_group_bytes)
    # Codes of different words can share a prefix or suffix, so trim each span to whole codes.
    start = F.ceil(F.col("start") / code_width)
    end = F.floor((F.col("start") + F.col("size")) / code_width)
    return (
        spans.filter(start < end)
        .groupBy(*DOC_KEY)
        .agg(collect_spans(start, end).alias("passage_spans"))
    )


def _encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each `text` with the concatenated fixed-width codes of its words."""
    for batch in slices(batches):
        words = find_words(batch["text"], _WHITESPACE)
        codes = [
            doc_codes.tobytes()
            for doc_codes in np.split(
                words.hashes.astype(_WORD_CODE_DTYPE), words.offsets[1:-1]
            )
        ]
        yield pa.record_batch(
            {name: batch[name] for name in DOC_KEY}
            | {"text": pa.array(codes, pa.binary())}
        )


def _find_repeats_in_texts(
    texts: DataFrame, length: int, max_group_bytes: int
) -> DataFrame:
    """Return spans covering the repeated windows in whole texts."""
    segments = texts.select(
        *DOC_KEY, F.lit(0).alias("base"), F.col("text").cast("binary")
    )
    return _find_repeats_in_segments(
        segments.filter(F.length("text") >= length),
        length,
        2 * length // 3,
        max_group_bytes,
    )


def _find_repeats_in_segments(
    segments: DataFrame, length: int, slack: int, max_group_bytes: int
) -> DataFrame:
    """Return spans covering the repeated windows in `segments`, using anchors of `length - slack` bytes."""
    chunks = materialize(
        mark_repeats(
            segments,
            partial(_split_into_chunks, length=length, slack=slack),
            _CHUNK_SCHEMA,
        )
    )
    representative = F.min(F.struct(*_SEGMENT_KEY, "start", "size")).alias("example")
    distinct_chunks = chunks.groupBy("fingerprint", "digest").agg(
        F.sum("copies").alias("copies"), representative
    )
    distinct_chunks = materialize(
        distinct_chunks.select("fingerprint", "digest", "copies", "example.*")
    )
    duplicates = distinct_chunks.filter("copies > 1").select(
        "fingerprint", "digest", "copies"
    )
    duplicate_spans = salted_join(
        chunks, duplicates, duplicates, (*DOC_KEY, "start"), "left_semi"
    ).select(*DOC_KEY, "start", "size")

    is_skewed = (F.sum("size") > max_group_bytes) & F.lit(slack > 0)
    groups = distinct_chunks.groupBy("fingerprint").agg(
        F.count("*").alias("n_kinds"),
        F.min("copies").alias("fewest"),
        is_skewed.alias("crowded"),
    )
    groups, metrics = materialize_and_measure(
        groups.filter("fewest = 1"), crowded=F.count_if("crowded")
    )
    candidates = salted_join(
        distinct_chunks,
        groups,
        groups.select("fingerprint", "n_kinds"),
        spread_by=["digest"],
    )
    candidate_texts = materialize(_with_chunk_bytes(candidates, segments))
    partitioned = repartition_across_cluster(
        candidate_texts.filter("NOT crowded"), "fingerprint"
    ).sortWithinPartitions("fingerprint")
    window_spans = materialize(
        partitioned.mapInArrow(
            partial(_search, length=length, unit=max_group_bytes), _SPAN_SCHEMA
        )
    )
    spans = duplicate_spans.unionByName(window_spans)
    if not metrics["crowded"]:
        return spans
    skewed_segments = candidate_texts.filter("crowded").select(
        *DOC_KEY, F.col("start").alias("base"), "text"
    )
    return spans.unionByName(
        _find_repeats_in_segments(
            repartition_across_cluster(skewed_segments, *_SEGMENT_KEY),
            length,
            slack // 17,
            max_group_bytes,
        )
    )


def _anchor_hashes(data: np.ndarray, length: int, slack: int) -> np.ndarray:
    """Return each window's anchor: the minimum hash of its substrings of `length - slack` bytes."""
    anchors = np.zeros(len(data), np.uint64)
    for start in range(0, len(data) - length + 1, _HASH_BATCH_SIZE):
        hashes = _BYTE_HASHES.take(data[start : start + _HASH_BATCH_SIZE + length - 1])
        hashes = reduce_sliding_windows(
            hashes,
            length - slack,
            lambda left, right, step: left * pow(GOLDEN, step, 2**64) + right,
        )
        min_hashes = reduce_sliding_windows(
            hashes, slack + 1, lambda left, right, _: np.minimum(left, right)
        )
        anchors[start : start + len(min_hashes)] = min_hashes
    return anchors


def _split_into_chunks(
    batch: pa.RecordBatch, length: int, slack: int
) -> pa.RecordBatch:
    """Split texts into chunks of consecutive windows that share an anchor.

    Long runs of the same anchor, as in periodic text, are split at fixed intervals.
    """
    texts = to_text_buffer(batch["text"])
    anchors = _anchor_hashes(texts.data, length, slack)
    is_boundary = np.append(change_mask(anchors), True)
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    for i in np.flatnonzero(np.diff(boundaries) > 4 * length):
        is_boundary[boundaries[i] : boundaries[i + 1] : 4 * length] = True
    boundaries = np.flatnonzero(is_boundary)
    segment_indices = find_segment_indices(texts.offsets, boundaries[:-1])
    ends = np.minimum(boundaries[1:] + length - 1, texts.offsets[segment_indices + 1])
    has_window = ends - boundaries[:-1] >= length
    starts, ends, segment_indices, raw = (
        boundaries[:-1][has_window],
        ends[has_window],
        segment_indices[has_window],
        texts.data.tobytes(),
    )
    chunks = (raw[start:end] for start, end in zip(starts.tolist(), ends.tolist()))
    digests_and_flags = np.array(
        [
            (xxhash.xxh3_64_intdigest(chunk), _may_have_internal_repeat(chunk, length))
            for chunk in chunks
        ],
        "u8, ?",
    )
    return _combine_duplicate_chunks(
        {
            **{name: batch[name].to_numpy()[segment_indices] for name in _SEGMENT_KEY},
            "start": (
                starts
                - texts.offsets[segment_indices]
                + batch["base"].to_numpy()[segment_indices]
            ).astype(np.int32),
            "size": (ends - starts).astype(np.int32),
            "fingerprint": anchors[starts].view(np.int64),
            "digest": digests_and_flags["f0"].astype(np.int64),
        },
        segment_indices,
        may_repeat=digests_and_flags["f1"],
    )


def _combine_duplicate_chunks(
    chunks: dict[str, np.ndarray], segment_indices: np.ndarray, may_repeat: np.ndarray
) -> pa.RecordBatch:
    """Combine duplicate chunks within one batch slice and record their counts in `copies`.

    The first occurrence of a chunk represents all its copies. Later occurrences are known repeats, so each
    consecutive run of them is merged into a single chunk with its own synthetic anchor.
    """
    _, first_indices, inverse, counts = np.unique_all(chunks["digest"])
    is_duplicate = first_indices[inverse] != np.arange(len(inverse))
    kept_indices = np.flatnonzero(
        ~is_duplicate | change_mask(is_duplicate) | change_mask(segment_indices)
    )
    ends = np.maximum.reduceat(chunks["start"] + chunks["size"], kept_indices)
    chunks, copies = {
        name: values[kept_indices] for name, values in chunks.items()
    }, counts[inverse[kept_indices]].astype(np.int32)
    chunks["size"] = ends - chunks["start"]
    position_hashes = mix64(
        mix64((chunks["doc"] ^ chunks["version"]).view(np.uint64))
        + chunks["start"].astype(np.uint64)
    )
    chunks["fingerprint"] = np.where(
        is_duplicate[kept_indices],
        position_hashes.view(np.int64),
        chunks["fingerprint"],
    )
    return pa.record_batch(
        chunks | {"copies": copies, "repeated": may_repeat[kept_indices] | (copies > 1)}
    )


def _may_have_internal_repeat(chunk: bytes, length: int) -> bool:
    """Return whether a chunk might contain two identical windows.

    If it does, the bytes shared by all its windows must occur in it at least twice.
    """
    shared = chunk[len(chunk) - length : length][:32]
    return chunk.find(shared) != chunk.rfind(shared)


def _with_chunk_bytes(chunks: DataFrame, segments: DataFrame) -> DataFrame:
    """Add each chunk's bytes as `text`. Chunks are grouped by segment first so the join does not duplicate texts."""

    def add_text(chunk: Column) -> Column:
        return chunk.withField(
            "text",
            F.substring("text", chunk["start"] - F.col("base") + 1, chunk["size"]),
        )

    chunk_list = F.collect_list(
        F.struct("fingerprint", "crowded", "start", "size")
    ).alias("pieces")
    joined = segments.join(
        chunks.groupBy(*_SEGMENT_KEY).agg(chunk_list).hint("merge"), list(_SEGMENT_KEY)
    )
    return joined.select(*DOC_KEY, F.inline(F.transform("pieces", add_text)))


def _search(
    batches: Iterator[pa.RecordBatch], length: int, unit: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of repeated windows in the input chunks, which must be sorted by anchor."""
    for chunks in _rebatch_by_anchor(batches, unit):
        texts = to_text_buffer(chunks["text"])
        repeat_offsets = find_repeat_offsets(texts, length)
        chunk_indices = find_segment_indices(texts.offsets, repeat_offsets)
        run_starts = np.flatnonzero(
            change_mask(repeat_offsets - np.arange(len(repeat_offsets)))
            | change_mask(chunk_indices)
        )
        chunk_indices, n_windows = chunk_indices[run_starts], np.diff(
            run_starts, append=len(repeat_offsets)
        )
        starts = (
            repeat_offsets[run_starts]
            - texts.offsets[chunk_indices]
            + chunks["start"].to_numpy()[chunk_indices]
        )
        span_columns = {
            "start": starts.astype(np.int32),
            "size": (n_windows + length - 1).astype(np.int32),
        }
        yield pa.record_batch(
            {name: chunks[name].take(chunk_indices) for name in DOC_KEY} | span_columns
        )


def _rebatch_by_anchor(
    batches: Iterator[pa.RecordBatch], unit: int
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted chunks into batches of about `unit` bytes, keeping chunks with the same anchor together."""
    pending = []
    for batch in filter(len, batches):
        chunks = pa.concat_batches([*pending, batch])
        boundaries = np.append(
            np.flatnonzero(change_mask(chunks["fingerprint"].to_numpy())), len(chunks)
        )
        group_sizes = np.add.reduceat(chunks["size"].to_numpy(), boundaries[:-1])
        *complete, last = (
            chunks.slice(boundaries[first], boundaries[stop] - boundaries[first])
            for first, stop in split_by_size(group_sizes, unit)
        )
        yield from complete
        pending = [last]
    yield from pending
