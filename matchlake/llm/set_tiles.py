"""Exact Jaccard similarity join between the member sets of one block and the sets that probe it."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from matchlake.llm.arrays import expand_ranges, lengths_to_offsets

_NODE_TYPE = "struct<doc: bigint, version: bigint>"
LINKS_SCHEMA = f"node {_NODE_TYPE}, neighbour {_NODE_TYPE}, n_links bigint"


def compare_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Compare each probe set with the block members that precede it in (size, node) order.

    This ordering ensures that a pair is compared in only one tile. The result has fewer than two rows per set:
    spanning edges that preserve the connected components of the similarity graph, and rows with a null `neighbour`
    that count the documents linked to each set.
    """
    tile = tile.combine_chunks()
    nodes = tile["node"].chunk(0)
    shingle_sets = tile["shingles"].chunk(0)
    sizes = tile["size"].to_numpy().astype(np.int64)
    copies = tile["copies"].to_numpy()
    _, ranks = np.unique(
        np.column_stack([sizes, *nodes.flatten()]), axis=0, return_inverse=True
    )
    is_member = tile["is_member"].to_numpy()
    members = np.flatnonzero(is_member)
    offsets = shingle_sets.offsets.to_numpy()
    shingles = shingle_sets.values.to_numpy()
    index = _InvertedIndex(shingle_sets.take(members))
    member_sizes = sizes[members]
    member_ranks = ranks[members]

    n_links = np.zeros(len(tile), np.int64)
    roots = members.copy()
    edges = []
    for probe in np.flatnonzero(~is_member & (ranks > member_ranks.min())).tolist():
        overlaps = index.overlaps(shingles[offsets[probe] : offsets[probe + 1]])
        union_sizes = sizes[probe] + member_sizes - overlaps
        is_similar = (
            overlaps * threshold.denominator >= union_sizes * threshold.numerator
        )
        matches = np.flatnonzero(is_similar & (member_ranks < ranks[probe]))
        if len(matches):
            n_links[probe] = copies[members[matches]].sum()
            n_links[members[matches]] += copies[probe]
            merged_root, *other_roots = matched_roots = set(roots[matches].tolist())
            edges.extend((probe, root) for root in matched_roots)
            if other_roots:
                roots[np.isin(roots, other_roots)] = merged_root

    linked_rows = np.flatnonzero(n_links)
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table(
        {
            "node": nodes.take(np.concatenate([src, linked_rows])),
            "neighbour": pa.concat_arrays(
                [nodes.take(dst), pa.nulls(len(linked_rows), nodes.type)]
            ),
            "n_links": np.concatenate([np.zeros_like(src), n_links[linked_rows]]),
        }
    )


class _InvertedIndex:
    """Map each shingle to a posting list of the sets that contain it.

    The complement is stored instead when it is shorter, which is typical of near-duplicates.
    """

    def __init__(self, sets: pa.ListArray):
        self._n_sets = len(sets)
        set_ids = np.repeat(np.arange(len(sets)), sets.value_lengths())
        self._shingles, _, shingle_ids, counts = np.unique_all(
            sets.flatten().to_numpy()
        )
        self._is_common = 2 * counts > len(sets)
        common_mask = self._is_common[shingle_ids]
        is_absent = np.ones((self._is_common.sum(), len(sets)), bool)
        is_absent[
            (np.cumsum(self._is_common) - 1)[shingle_ids[common_mask]],
            set_ids[common_mask],
        ] = False
        absent_shingle_rows, absent_set_ids = np.nonzero(is_absent)
        posting_keys = np.concatenate(
            [
                shingle_ids[~common_mask],
                np.flatnonzero(self._is_common)[absent_shingle_rows],
            ]
        )
        self._entries = np.concatenate(
            [set_ids[~common_mask], absent_set_ids + len(sets)]
        )[np.argsort(posting_keys)]
        self._lengths = np.bincount(posting_keys, minlength=len(counts))
        self._starts = lengths_to_offsets(self._lengths)

    def overlaps(self, shingles: np.ndarray) -> np.ndarray:
        """Return the size of each indexed set's intersection with `shingles`, which must be distinct."""
        positions = np.searchsorted(self._shingles, shingles)
        shingle_ids = positions[self._shingles.take(positions, mode="clip") == shingles]
        postings = self._entries.take(
            expand_ranges(self._starts[shingle_ids], self._lengths[shingle_ids])
        )
        n_present, n_absent = np.bincount(postings, minlength=2 * self._n_sets).reshape(
            2, -1
        )
        return n_present + self._is_common[shingle_ids].sum() - n_absent
