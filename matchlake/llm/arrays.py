"""NumPy views over the text in an Arrow batch, for steps that scan every byte of a corpus."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The odd multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TextBuffer(NamedTuple):
    """The concatenated UTF-8 bytes of multiple texts. Text `n` spans `offsets[n]` to `offsets[n + 1]`."""

    data: np.ndarray
    offsets: np.ndarray


class WordSpans(NamedTuple):
    """Words as byte ranges of `lowered`. The words of text `n` span indices `offsets[n]` to `offsets[n + 1]`."""

    lowered: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def to_text_buffer(column: pa.Array) -> TextBuffer:
    """Convert a string or binary column to a `TextBuffer`, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return TextBuffer(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_by_size(sizes: np.ndarray, max_total: int) -> Iterator[tuple[int, int]]:
    """Split a sequence into index ranges that each total less than `max_total`, excluding their last element."""
    group_ids = (np.cumsum(sizes) - sizes) // max_total
    return pairwise([*np.flatnonzero(change_mask(group_ids)).tolist(), len(sizes)])


def slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about `max_bytes` of `text` to keep working arrays small. Texts are never split."""
    for batch in batches:
        for start, stop in split_by_size(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), max_bytes
        ):
            yield batch.slice(start, stop - start)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches into non-empty batches of about `min_rows` rows."""
    buffered, num_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        num_rows += len(batch)
        if num_rows >= min_rows:
            yield pa.concat_batches(buffered)
            buffered, num_rows = [], 0
    if num_rows:
        yield pa.concat_batches(buffered)


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from the previous value. The first element is always true."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[change_mask(sorted_values)]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_segment_indices(offsets: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the segment that contains each index."""
    return np.searchsorted(offsets, indices, "right") - 1


def reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values by doubling. `combine` merges two windows offset by a given step."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:], step)
        current_width += step
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return an unsigned 64-bit hash of each byte range. Short ranges are vectorized, eight bytes at a time."""
    blocks = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    hashes = mix64(
        lengths.astype(np.uint64) * GOLDEN
        + (blocks[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in (8, 16, 24):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            + (
                blocks[starts[pending] + offset]
                & _LOW_BYTE_MASKS.take(remaining, mode="clip")
            )
        )
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes


def find_words(column: pa.Array, separators: bytes) -> WordSpans:
    """Lowercase ASCII letters and split each text into words on the ASCII `separators`."""
    texts = to_text_buffer(column)
    lowered = texts.data.tobytes().lower()
    is_word_byte = np.frombuffer(
        lowered.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    is_mid_word = np.zeros(len(is_word_byte) + 1, bool)
    is_mid_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    is_mid_word[texts.offsets] = False
    starts = np.flatnonzero(is_word_byte & ~is_mid_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~is_mid_word[1:]) + 1
    hashes = hash_ranges(np.frombuffer(lowered, np.uint8), starts, ends - starts)
    return WordSpans(
        lowered, starts, ends, hashes, np.searchsorted(starts, texts.offsets)
    )


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a signed 64-bit hash of each shingle of `width` words, indexed by its first word."""
    num_shingles = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:num_shingles]
    for offset in range(1, width):
        hashes = hashes * GOLDEN + word_hashes[offset : offset + num_shingles]
    return mix64(hashes).view(np.int64)


def shingle_sets(words: WordSpans, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text with 1 to `width - 1` words has a single shingle."""
    shingles = shingle_hashes(words.hashes, width)
    return [
        (
            distinct(shingles[start : stop - width + 1])
            if stop - start >= width
            else shingle_hashes(words.hashes[start:stop], stop - start)
        )
        for start, stop in pairwise(words.offsets.tolist())
    ]
