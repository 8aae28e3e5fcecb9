"""Pack tokenized documents into training sequences using harmonic bin packing (Lee and Lee, 1985).

A chunk longer than 1/(k+1) of the capacity and at most 1/k belongs to size class k, whose sequences hold exactly k
chunks. This needs only one open bin per class and no knowledge of other documents, so each task packs its own partition
while tokenizing it, without a shuffle.

Plain harmonic packing can waste half a sequence. Here, a document that fits its class poorly is split so that its
first chunk fills a slot of the next class exactly. The smallest chunks, and those in bins that are still open when a
task ends, are concatenated, which leaves one partial sequence per task.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchlake.llm.arrays import slices
from matchlake.llm.tokenizing import broadcast_encoder

_SEQUENCE_SCHEMA = """
    sequence_id bigint, size_class int, n_tokens int, token_ids binary,
    pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>
"""


class _Chunk(NamedTuple):
    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    n_classes: int = 32,
    pad_id: int = 0,
) -> DataFrame:
    """Return one row per packed sequence of at most `capacity` tokens. Every token appears in exactly one sequence.

    - `sequence_id` is unique, but not consecutive.
    - `size_class` is the number of chunks per sequence in that class, or null for concatenated chunks.
    - `token_ids` holds little-endian unsigned 32-bit ids: `n_tokens` real tokens, then `pad_id` up to the capacity,
      unless `n_tokens` is a power of two. A sequence with a size class is less than `1 / n_classes` padding.
    - `pieces` lists each chunk's `doc_id`, its `start` in the document, its `length`, the document's `doc_tokens` and
      its `offset` in the sequence.

    A document is encoded as its token ids plus `end_id`, so a null or empty text is just `end_id`. Long documents span
    several sequences. Every row is packed, including duplicates and rows with a null id. Empty input gives no sequences.
    """
    if capacity < 1 or n_classes < 2:
        raise ValueError(
            "Packing needs a capacity of at least one id and at least two classes."
        )
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    schema = StructType.fromDDL(_SEQUENCE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def tokenize_and_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[_Chunk]:
        for batch in slices(batches):
            ids, offsets = get_encoder().encode(batch["text"], end_id)
            for doc_id, (doc_start, doc_end) in zip(
                batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
            ):
                for start, stop in pairwise(
                    accumulate(
                        chunk_lengths(doc_end - doc_start, capacity, n_classes),
                        initial=0,
                    )
                ):
                    yield _Chunk(
                        doc_id,
                        start,
                        ids[doc_start + start : doc_start + stop].copy(),
                        doc_end - doc_start,
                    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = enumerate(
            _fill(tokenize_and_chunk(batches), capacity, n_classes),
            TaskContext.get().partitionId() << 32,
        )
        rows = (
            _build_sequence_row(sequence_id, size_class, chunks, capacity, pad_id)
            for sequence_id, (size_class, chunks) in sequences
        )
        while batch_rows := list(islice(rows, 1 + (1 << 20) // capacity)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "string(text) AS text"
    ).mapInArrow(pack_partition, schema)


def chunk_lengths(length: int, capacity: int, n_classes: int) -> Iterator[int]:
    """Split a document's length into chunk lengths that waste less than `1 / n_classes` of a sequence in their class."""
    while length:
        size_class = capacity // length
        fits = (capacity - size_class * length) * n_classes < capacity
        chunk_length = (
            length
            if fits
            else _max_chunk_length(capacity // (size_class + 1), capacity, n_classes)
        )
        yield chunk_length
        length -= chunk_length


def _max_chunk_length(length: int, capacity: int, n_classes: int) -> int:
    """Return the longest length up to `length` within the waste limit. Only rounding at tiny capacities reduces it."""
    return next(
        candidate
        for candidate in range(length, 0, -1)
        if capacity % candidate * n_classes < capacity
    )


def _fill(
    chunks: Iterable[_Chunk], capacity: int, n_classes: int
) -> Iterator[tuple[int | None, list[_Chunk]]]:
    """Yield the size class and chunks of each sequence as soon as it is full."""
    open_bins, mixed_bin, remaining = defaultdict(list), [], capacity

    def append_to_mixed_bin(chunk: _Chunk) -> Iterator[tuple[None, list[_Chunk]]]:
        nonlocal mixed_bin, remaining
        while len(chunk.ids):
            n_tokens = min(remaining, len(chunk.ids))
            mixed_bin.append(chunk._replace(ids=chunk.ids[:n_tokens]))
            chunk, remaining = (
                chunk._replace(start=chunk.start + n_tokens, ids=chunk.ids[n_tokens:]),
                remaining - n_tokens,
            )
            if not remaining:
                yield None, mixed_bin
                mixed_bin, remaining = [], capacity

    for chunk in chunks:
        size_class = capacity // len(chunk.ids)
        if size_class >= n_classes:
            yield from append_to_mixed_bin(chunk)
            continue
        open_bins[size_class].append(chunk)
        if len(open_bins[size_class]) == size_class:
            yield size_class, open_bins.pop(size_class)
    for partial_bin in open_bins.values():
        for chunk in partial_bin:
            yield from append_to_mixed_bin(chunk)
    if mixed_bin:
        yield None, mixed_bin


def _build_sequence_row(
    sequence_id: int,
    size_class: int | None,
    chunks: list[_Chunk],
    capacity: int,
    pad_id: int,
) -> dict:
    *offsets, n_tokens = accumulate((len(chunk.ids) for chunk in chunks), initial=0)
    ids = np.full(n_tokens if n_tokens.bit_count() == 1 else capacity, pad_id, "<u4")
    np.concatenate([chunk.ids for chunk in chunks], out=ids[:n_tokens])
    return {
        "sequence_id": sequence_id,
        "size_class": size_class,
        "n_tokens": n_tokens,
        "token_ids": ids.tobytes(),
        "pieces": [
            (chunk.doc_id, chunk.start, len(chunk.ids), chunk.doc_tokens, offset)
            for chunk, offset in zip(chunks, offsets)
        ],
    }
