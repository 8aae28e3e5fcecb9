"""Deduplicate passages using content-defined chunking.

A rolling gear hash is computed over each text (Xia et al., "FastCDC", 2016), and a chunk ends where it falls below a
threshold. Boundaries depend only on the bytes just before them, so an insertion affects only nearby chunks. Chunks are
compared by digest. Finding duplicates shuffles only the digests; the texts are shuffled once, to remove them.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.arrays import (
    GOLDEN,
    TextBuffer,
    mix64,
    reduce_sliding_windows,
    find_segment_indices,
    to_text_buffer,
)
from matchlake.llm.corpus import DOC_KEY, join_doc_results, keyed_texts, staged
from matchlake.llm.expressions import collect_spans, spans_or_empty, text_outside_spans
from matchlake.llm.repeats import mark_repeats

# Each step shifts the hash by one bit, so a 16-bit hash depends only on the last 16 bytes.
_HASH_WINDOW_BYTES = 16
GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN).astype(np.uint16)


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk sizes in bytes. The last chunk of a text may be shorter. Boundaries never split a UTF-8 character."""

    min_size: int = 16
    mean_size: int = 28
    max_size: int = 256

    def __post_init__(self):
        if not _HASH_WINDOW_BYTES <= self.min_size < self.mean_size <= self.max_size:
            raise ValueError(
                f"Chunk sizes must satisfy {_HASH_WINDOW_BYTES} <= min_size < mean_size <= max_size."
            )

    def edges(self, texts: TextBuffer) -> list[int]:
        """Return the chunk boundaries: the start offset of each chunk, followed by the final end offset."""
        gear_hashes = reduce_sliding_windows(
            GEAR_TABLE.take(texts.data),
            _HASH_WINDOW_BYTES,
            lambda left, right, step: (left << step) + right,
        )[:-1]
        is_char_start = (texts.data & 0xC0) != 0x80
        below_threshold = (
            gear_hashes
            <= (1 << _HASH_WINDOW_BYTES) // (self.mean_size - self.min_size) - 1
        )
        candidates = (
            np.flatnonzero(below_threshold & is_char_start[_HASH_WINDOW_BYTES:])
            + _HASH_WINDOW_BYTES
        )
        boundaries, chunk_start = [0], 0
        for text_end, cut_points in zip(
            texts.offsets[1:].tolist(),
            np.split(candidates, candidates.searchsorted(texts.offsets[1:])),
        ):
            for cut_point in (*cut_points.tolist(), text_end):
                while cut_point - chunk_start > self.max_size:
                    chunk_start += self.max_size
                    chunk_start -= int(
                        is_char_start[chunk_start : chunk_start - 4 : -1].argmax()
                    )
                    boundaries.append(chunk_start)
                if (
                    cut_point - chunk_start >= self.min_size
                    or cut_point == text_end > chunk_start
                ):
                    boundaries.append(chunk_start := cut_point)
        return boundaries


def remove_repeated_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig(), min_run: int = 128
) -> DataFrame:
    """Remove duplicate passages from `text` and add `n_bytes`, `shared_spans` and `removed_spans`. All rows are kept.

    Spans are byte ranges of the original text, whose length is `n_bytes`. A shared span is a run of at least `min_run`
    bytes whose chunks all occur elsewhere too, in any document. A removed span is such a run whose chunks all occur
    earlier, ordered by id and then position. The first occurrence of a passage is therefore kept, as are short common
    phrases. Up to about one chunk at either end of a passage may be missed.

    Null and empty texts are unchanged. Null ids sort last, and ties on id are broken by a hash of the text. Rows with
    the same id and text share all their chunks, but neither precedes the other, so they get the same output text.
    """
    annotated_df = join_doc_results(docs, _repeated_runs(docs, chunking, min_run))
    annotated_df = annotated_df.withColumns(
        {name: spans_or_empty(name) for name in ("shared_spans", "removed_spans")}
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return annotated_df.withColumns(
        {
            "n_bytes": n_bytes,
            "text": text_outside_spans(F.col("text"), F.col("removed_spans")),
        }
    )


@staged
def _repeated_runs(
    docs: DataFrame, chunking: ChunkingConfig, min_run: int
) -> DataFrame:
    def fingerprint_chunks(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = to_text_buffer(batch["text"])
        data, boundaries = texts.data.tobytes(), chunking.edges(texts)
        fingerprints = np.array(
            [
                xxhash.xxh3_64_intdigest(data[start:end])
                for start, end in pairwise(boundaries)
            ],
            np.uint64,
        )
        boundaries = np.array(boundaries)
        doc_indices = find_segment_indices(texts.offsets, boundaries[:-1])
        span_columns = {
            "start": boundaries[:-1] - texts.offsets[doc_indices],
            "size": np.diff(boundaries),
        }
        return pa.record_batch(
            {name: batch[name].take(doc_indices) for name in DOC_KEY}
            | {name: values.astype(np.int32) for name, values in span_columns.items()}
            | {"fingerprint": fingerprints.view(np.int64)}
        )

    def collect_long_spans(start: Column) -> Column:
        return F.filter(
            collect_spans(start, start + F.col("size")),
            lambda span: span["end"] - span["start"] >= min_run,
        )

    schema = "doc bigint, version bigint, start int, size int, fingerprint bigint"
    chunks_df = mark_repeats(
        keyed_texts(docs), fingerprint_chunks, schema, order=(*DOC_KEY, "start")
    )
    spans_df = chunks_df.groupBy(*DOC_KEY).agg(
        collect_long_spans(F.col("start")).alias("shared_spans"),
        collect_long_spans(F.when(F.col("later"), F.col("start"))).alias(
            "removed_spans"
        ),
    )
    return spans_df.filter(F.size("shared_spans") > 0)
