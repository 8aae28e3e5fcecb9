"""Find repeated substrings in a set of strings by merging the Burrows-Wheeler transforms (BWTs) of its shards.

Suffixes are sorted only within a shard. The merged order of all shards is an interleave of their rows, which is
refined until it is correct up to a given prefix length (Holt and McMillan, "Merging of multi-string BWTs with
applications", 2014). Rows that are still tied share a prefix of that length, and rows that are no longer tied are
skipped (Egidi and Manzini, "Lightweight BWT and LCP merging via the Gap algorithm", 2017). Those algorithms advance one
symbol per pass; this implementation also uses prefix doubling, so 400 symbols take ten passes.
"""

from collections.abc import Sequence

import numpy as np

from matchlake.llm.arrays import (
    TextBuffer,
    change_mask,
    lengths_to_offsets,
    split_by_size,
)


def find_repeat_offsets(
    texts: TextBuffer, length: int, shard_bytes: int = 30_000
) -> np.ndarray:
    """Return the sorted offsets in `texts.data` of all `length`-byte substrings that repeat within or across texts."""
    bwts, positions = [], []
    for start, stop in split_by_size(np.diff(texts.offsets), shard_bytes):
        shard_offset = texts.offsets[start]
        text_ends = texts.offsets[start + 1 : stop + 1]
        # Add one to every byte to reserve zero as the string terminator.
        symbols = np.insert(
            texts.data[shard_offset : text_ends[-1]].astype(np.int16) + 1,
            text_ends - shard_offset,
            0,
        )
        suffixes = suffix_array(symbols)
        bwts.append(symbols[suffixes - 1])
        positions.append(
            (shard_offset + lengths_to_offsets(symbols > 0)).take(suffixes)
        )
    rows, _ = common_prefix_intervals(bwts, length)
    return np.sort(np.concatenate(positions).take(rows))


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of one shard. Terminators are treated as distinct symbols, ordered by position."""
    size, is_terminator = len(symbols), symbols == 0
    ranks = np.where(
        is_terminator,
        np.cumsum(is_terminator),
        symbols.astype(np.int64) + is_terminator.sum(),
    )
    position_bits, depth = size.bit_length(), 1
    while True:
        # Pack the ranks of as many consecutive blocks as fit, plus the position, into one integer sort key.
        rank_bits = int(ranks.max()).bit_length()
        keys = np.zeros(size, np.int64)
        ranks_per_key = (63 - position_bits) // rank_bits
        if ranks_per_key < 2:
            raise ValueError("A shard must have fewer than two million symbols.")
        for shift in range(0, ranks_per_key * depth, depth):
            keys <<= rank_bits
            keys[: max(size - shift, 0)] |= ranks[shift:]
        keys = np.sort(keys << position_bits | np.arange(size))
        suffixes = keys & ((1 << position_bits) - 1)
        is_new_rank = change_mask(keys >> position_bits)
        if is_new_rank.all():
            return suffixes
        ranks[suffixes], depth = np.cumsum(is_new_rank), depth * ranks_per_key


def common_prefix_intervals(
    bwts: Sequence[np.ndarray], length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows that share their first `length` symbols with another row, in merged order, and their intervals.

    Rows are numbered consecutively across the BWTs. An interval is identified by its start in the merged order.
    """
    # A stable argsort of a BWT maps each row to the row of the suffix that is one symbol shorter (inverse LF mapping).
    offsets = lengths_to_offsets([len(bwt) for bwt in bwts])
    successor = np.concatenate(
        [offset + np.argsort(bwt, kind="stable") for offset, bwt in zip(offsets, bwts)]
    )
    interleave = _Interleave(np.concatenate(bwts).take(successor))
    symbol_intervals = interleave.intervals.copy()
    jump_table = successor
    for bit in bin(length)[3:]:
        interleave.refine(interleave.intervals, jump_table)
        jump_table = jump_table.take(jump_table)
        if bit == "1":
            interleave.refine(symbol_intervals, jump_table)
            jump_table = successor.take(jump_table)
    return interleave.rows, interleave.intervals.take(interleave.rows)


class _Interleave:
    """The merged order up to the current prefix depth. Tracks each row's interval and the `rows` still tied."""

    def __init__(self, first_symbols: np.ndarray):
        self.rows = np.argsort(first_symbols, kind="stable")
        self.intervals = np.empty(len(first_symbols), np.int64)
        self._places = np.arange(len(first_symbols))
        sorted_symbols = first_symbols.take(self.rows)
        self._split(change_mask(sorted_symbols) | (sorted_symbols == 0))

    def refine(self, intervals: np.ndarray, jump_table: np.ndarray) -> None:
        """Sort tied rows by the `intervals` of the suffixes after their common prefix, looked up in `jump_table`.

        Within an interval each shard's rows are already sorted, so the stable sort only interleaves them.
        """
        keys = self._tied << 32 | intervals.take(jump_table.take(self.rows))
        sort_order = np.argsort(keys, kind="stable")
        self.rows = self.rows.take(sort_order)
        self._split(change_mask(keys.take(sort_order)))

    def _split(self, is_interval_start: np.ndarray) -> None:
        interval_ids = np.maximum.accumulate(self._places * is_interval_start)
        self.intervals[self.rows] = interval_ids
        tied = np.flatnonzero(~(is_interval_start & np.roll(is_interval_start, -1)))
        self.rows, self._places, self._tied = (
            self.rows.take(tied),
            self._places.take(tied),
            interval_ids.take(tied),
        )
