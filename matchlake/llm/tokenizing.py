"""Cached tokenization with a `tokenizers` file, several times faster than encoding each text directly.

Most words in a corpus are repeats. Texts are therefore split into chunks at boundaries that no token can span, and
each Python worker calls the tokenizer only for the chunks missing from its fixed-size cache.
"""

import os
import string
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from matchlake.llm.arrays import (
    TextBuffer,
    hash_ranges,
    expand_ranges,
    lengths_to_offsets,
    split_by_size,
    to_text_buffer,
)

# Bit flags for the bytes before and after a split point. A split requires the same flag on both sides.
_BEFORE_SPACE, _BEFORE_STOP = 1, 2
_SPACES, _STOPS = " \t\n\r", "!#$%&*,.:;?"

# A rare single-token word, used as the separator between chunks that are encoded in one call.
_MARKER = b" ~"

# Covers every kind of split point in many contexts. Splitting is disabled if it changes how this text is tokenized.
_PROBE_TEXT = "It's a Test, isn't it?! Été à  l'eau.\n\nNext\tline \r\n x1 22. a.b a*** (c) d:'s e;e 3,5 日本 語 z   y  "


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], "Encoder"]:
    """Broadcast the tokenizer and return a getter for the worker-local encoder. Only the driver needs the file."""
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        # Workers reuse broadcast values across tasks, so the encoder's cache is reused too.
        state = broadcast_state.value
        if "encoder" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"]

    return get_encoder


class Encoder:
    """Caching equivalent of `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding."""

    def __init__(self, definition: str, cache_bits: int = 21):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._cache = np.zeros(
            1 << cache_bits,
            [("hash", np.uint64), ("start", np.uint32), ("count", np.uint32)],
        )
        self._ids = np.zeros(4 << cache_bits, np.min_scalar_type(self.largest_id))
        self._n_ids = 0
        self._mark_ids = self._tokenizer.encode(
            _MARKER.decode(), add_special_tokens=False
        ).ids
        self._before, self._after = np.zeros((2, 256), np.uint8)
        self._before[0x21:0x7F] = _BEFORE_SPACE
        self._before[list(string.ascii_letters.encode())] |= _BEFORE_STOP
        self._after[list(_SPACES.encode())] = _BEFORE_SPACE
        self._after[list(_STOPS.encode())] = _BEFORE_STOP
        if not self._cuts_are_safe():
            self._after[:] = 0

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the offsets between texts.

        Null texts are treated as empty.
        """
        texts = to_text_buffer(column)
        boundaries = self._edges(texts)
        ids, counts = self._encode_cached(
            texts.data, boundaries[:-1], np.diff(boundaries)
        )
        offsets = lengths_to_offsets(counts)[np.searchsorted(boundaries, texts.offsets)]
        return np.insert(
            ids.astype(np.uint32), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))

    def _edges(self, texts: TextBuffer) -> np.ndarray:
        """Return chunk boundaries, splitting at whitespace after a visible character and punctuation after a letter."""
        before_flags = self._before.take(texts.data)
        before_flags[1:] |= _is_non_space_lead_byte(texts.data[:-1])
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[1:-1] = before_flags[:-1] & self._after.take(texts.data[1:])
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def _cuts_are_safe(self) -> bool:
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = _PROBE_TEXT + "".join(f"a {token} a{token}." for token in added_tokens)
        texts = to_text_buffer(pa.array([probe]))
        boundaries = self._edges(texts)
        chunked_ids, _ = self._encode_each(
            texts.data, boundaries[:-1], np.diff(boundaries)
        )
        return (
            chunked_ids.tolist()
            == self._tokenizer.encode(probe, add_special_tokens=False).ids
        )

    def _encode_cached(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if self._n_ids > 3 * len(self._cache):
            self._cache[:], self._n_ids = 0, 0
        hashes = hash_ranges(data, starts, sizes)
        slots = (hashes & (len(self._cache) - 1)).view(np.int64)
        entries = self._cache.take(slots)
        misses = np.flatnonzero(entries["hash"] != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        ids, counts = self._encode_new(
            data, starts[unique_misses], sizes[unique_misses]
        )
        new_entries = np.rec.fromarrays(
            [
                hashes[unique_misses],
                self._n_ids + lengths_to_offsets(counts)[:-1],
                counts,
            ],
            self._cache.dtype,
        )
        self._cache[slots[unique_misses]], entries[misses] = (
            new_entries,
            new_entries[inverse],
        )
        if self._n_ids + len(ids) > len(self._ids):
            self._ids = np.resize(self._ids, self._n_ids + len(ids))
        self._ids[self._n_ids : self._n_ids + len(ids)] = ids
        self._n_ids += len(ids)
        counts = entries["count"].astype(np.int64)
        return self._ids.take(expand_ranges(entries["start"], counts)), counts

    def _encode_new(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like `_encode_each`, but join chunks that start with whitespace and end a word to encode many per call."""
        last_offsets = starts + sizes - 1
        ends_word = (self._before[data[last_offsets]] > 0) | _is_non_space_lead_byte(
            data[last_offsets - 1]
        )
        is_joinable = (
            (self._after[data[starts]] == _BEFORE_SPACE)
            & ends_word
            & (len(self._mark_ids) == 1)
        )
        encoded_separately = self._encode_each(
            data, starts[~is_joinable], sizes[~is_joinable]
        )
        ids, counts = map(
            np.concatenate,
            zip(
                encoded_separately,
                *self._encode_joined(data, starts[is_joinable], sizes[is_joinable]),
            ),
        )
        inverse_order = np.argsort(np.argsort(is_joinable, kind="stable"))
        return (
            ids.take(
                expand_ranges(
                    lengths_to_offsets(counts)[inverse_order], counts[inverse_order]
                )
            ),
            counts[inverse_order],
        )

    def _encode_joined(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the token ids and per-chunk token counts for each batch of marker-separated chunks.

        Falls back to encoding chunks individually if a batch already contains the marker token.
        """
        raw = data.tobytes()
        for first, last in split_by_size(sizes, 4096):
            ranges = zip(starts[first:last].tolist(), sizes[first:last].tolist())
            text = (
                _MARKER.join([raw[start : start + size] for start, size in ranges])
                + _MARKER
            )
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text.decode(errors="replace")], add_special_tokens=False
            )
            ids = np.array(encoding.ids, np.uint32)
            marker_positions = np.flatnonzero(ids == self._mark_ids[0])
            if len(marker_positions) == last - first:
                yield np.delete(ids, marker_positions), np.diff(
                    marker_positions, prepend=-1
                ) - 1
            else:
                yield self._encode_each(data, starts[first:last], sizes[first:last])

    def _encode_each(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each byte range separately and return the concatenated token ids and per-range token counts."""
        raw, ids, counts = data.tobytes(), [], []
        for first, last in split_by_size(sizes, 4096):
            ranges = zip(starts[first:last].tolist(), sizes[first:last].tolist())
            chunks = [
                raw[start : start + size].decode(errors="replace")
                for start, size in ranges
            ]
            ids_per_chunk = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    chunks, add_special_tokens=False
                )
            ]
            ids.extend(chain.from_iterable(ids_per_chunk))
            counts.extend(map(len, ids_per_chunk))
        return np.array(ids, np.uint32), np.array(counts, np.int64)


def _is_non_space_lead_byte(data: np.ndarray) -> np.ndarray:
    """Return whether each byte is a UTF-8 lead byte for U+00C0 to U+07FF, a two-byte range without whitespace."""
    return (data >= 0xC3) & (data <= 0xDF)
