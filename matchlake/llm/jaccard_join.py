"""Exact Jaccard self-join on word shingle sets, and the resulting connected components of near-duplicates.

The join is size-aware (Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees", 2018). With
shingles sorted by ascending frequency, similar sets have overlapping prefixes. Small sets enumerate the fixed-size
subsets of their prefix and join on those. Large sets would have too many subsets, so they scan the inverted lists of
single shingles instead. The size boundary between the two is chosen to minimize the estimated cost on the input.

Four optimizations keep the work proportional to the corpus size without losing any links:

- A prefilter on a quarter of each set's hashes prunes documents that overlap too little with the rest of the corpus.
- Identical sets are deduplicated before the join.
- Similar sets are stored in blocks of bounded size, and inverted lists reference blocks instead of sets. A large group
  of near-duplicates is thus split into tiles that are compared in separate tasks. Each task returns link counts and a
  spanning forest, never the matching pairs.
- When only the components are needed, such near-duplicates are first compared with one pivot each. Sets connected by
  those links form a cluster, and the join then skips pairs within a cluster. Exact link counts cannot use this
  optimization, so they require a quadratic number of comparisons within a group.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from operator import mul

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.arrays import find_words, lengths_to_offsets, shingle_sets, slices
from matchlake.llm.corpus import DOC_KEY, NULL_ID, join_doc_results, key_columns, staged
from matchlake.llm.expressions import (
    to_exact_fraction,
    let,
    ceil_fraction_of,
    array_sum,
)
from matchlake.llm.repeats import mark_repeats
from matchlake.llm.set_tiles import LINKS_SCHEMA, compare_tile
from matchlake.operators.components import connected_components
from matchlake.operators.joins import salted_join
from matchlake.scratch import materialize, materialize_and_measure
from matchlake.session import repartition_across_cluster

_WHITESPACE = b" \t\n\x0b\x0c\r"

# Minimum weight of a set in a block, which also bounds the number of sets per block.
_MIN_SET_WEIGHT = 512

# A set is a pivot candidate for this many blocking keys, so near-duplicates with different keys can share a pivot.
_NUM_CANDIDATE_BLOCKING_KEYS = 8
_NO_CLUSTER = 0


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents are linked if their `shingle_words`-word shingle sets have a Jaccard index of at least `threshold`.

    The other fields tune the plan and do not affect the result. `boundary` is the maximum size of a set that
    enumerates subsets of `subset_size` shingles; by default it is chosen by cost. `block_shingles` limits block size.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    subset_size: int = 2
    boundary: int | None = None
    block_shingles: int = 1 << 18

    def __post_init__(self):
        if min(self.shingle_words, self.subset_size, self.block_shingles) < 1:
            raise ValueError(
                "Shingles, subsets and blocks have a size of at least one."
            )

    @property
    def share(self) -> Fraction:
        """Minimum overlap of two linked sets, as a fraction of the larger set."""
        return to_exact_fraction(self.threshold)

    @property
    def share_of_smaller(self) -> Fraction:
        """Minimum overlap of two linked sets, as a fraction of the smaller set."""
        return 2 * self.share / (1 + self.share)


def link_similar_documents(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` and `n_links`, the number of other rows linked to it.

    Text is split into words on ASCII whitespace, and A to Z are lowercased. A text with fewer words than the shingle
    width forms a single shingle. Shingles are compared by 64-bit hash. `component_id` is the smallest id in the row's
    connected component, including its own.

    Null, empty and blank texts have no shingles and no links. Duplicate rows are linked to each other. Rows with the
    same id are separate documents. Null ids are included, but label a component only if it has no other id.
    """
    return _groups(docs, similarity, count_links=True).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def group_similar_documents(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Like `link_similar_documents`, but omit `n_links`, so already connected sets need not be compared."""
    return _groups(docs, similarity, count_links=False).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row per component: the one with the smallest id, with ties broken by the smallest text hash.

    Rows without words are all kept, except that rows with the same id and text are always deduplicated.
    """
    first_keys = (
        _groups(docs, similarity, count_links=False)
        .filter("is_first")
        .select(*DOC_KEY)
        .distinct()
    )
    return join_doc_results(docs, first_keys, "left_semi", once=True)


@staged
def _groups(
    docs: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return each row's component, whether it `is_first` in that component, and `n_links` if `count_links` is set."""
    shingled = materialize(_with_shingles(docs, similarity))
    distinct_sets = shingled.filter("shingles IS NOT NULL").groupBy("digest")
    distinct_sets = distinct_sets.agg(
        F.count("*").alias("copies"),
        F.min(F.struct(*DOC_KEY)).alias("node"),
        F.first("shingles").alias("shingles"),
    )
    distinct_sets = materialize(
        distinct_sets.withColumns(
            {"set_id": F.monotonically_increasing_id(), "size": F.size("shingles")}
        )
    )
    sets = materialize(_sort_shingles_by_frequency(distinct_sets, similarity.share))
    links = (
        _similarity_join(sets, similarity)
        if count_links
        else _spanning_links(sets, similarity)
    )
    components = connected_components(
        links.filter("neighbour IS NOT NULL").select("node", "neighbour")
    )
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))

    set_results = (
        distinct_sets.select("digest", "copies", "node")
        .join(components, "node", "left")
        .join(link_counts, "node", "left")
    )
    joined = salted_join(
        shingled.drop("shingles"),
        set_results,
        distinct_sets.select("digest", "copies"),
        DOC_KEY,
        "left",
    )
    root = F.coalesce("component", "node", F.struct(*DOC_KEY))
    result = joined.select(
        "doc_id",
        *DOC_KEY,
        "n_shingles",
        F.when(root["doc"] == NULL_ID, F.col("doc_id"))
        .otherwise(root["doc"])
        .alias("component_id"),
        F.expr("coalesce(copies - 1, 0) + coalesce(n_links, 0)").alias("n_links"),
        (root == F.struct(*DOC_KEY)).alias("is_first"),
    )
    return result if count_links else result.drop("n_links")


def _similarity_join(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the links between sets as `LINKS_SCHEMA` rows, skipping pairs within a `cluster` if that column exists."""
    blocked = materialize(
        _assign_blocks(sets.drop("near_homes", "typicality"), similarity.block_shingles)
    )
    return materialize(_compare(blocked, _build_tiles(blocked, similarity), similarity))


def _spanning_links(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return enough links to produce the same connected components as the full join."""
    key_stats = sets.groupBy("home").agg(
        F.sum(_set_weight(F.col("size"))).alias("weight"), F.count("*").alias("n_sets")
    )
    hot_keys = key_stats.filter(F.col("weight") > similarity.block_shingles).drop(
        "weight"
    )
    hot_keys, metrics = materialize_and_measure(hot_keys, homes=F.count("*"))
    if not metrics["homes"]:
        return _similarity_join(sets, similarity)
    pivot_components = connected_components(
        _links_to_pivots(sets, hot_keys, similarity.share)
    )
    members = pivot_components.selectExpr(
        "explode(array(node, component)) AS node", "xxhash64(component) AS cluster"
    ).distinct()
    clustered = sets.join(members, "node", "left").withColumns(
        {
            "home": F.coalesce("cluster", "home"),
            "cluster": F.coalesce("cluster", F.lit(_NO_CLUSTER)),
        }
    )
    remaining_links = _similarity_join(materialize(clustered), similarity)
    return remaining_links.unionByName(
        pivot_components.withColumnRenamed("component", "neighbour"),
        allowMissingColumns=True,
    )


def _links_to_pivots(
    sets: DataFrame, homes: DataFrame, threshold: Fraction
) -> DataFrame:
    """For each blocking key in `homes`, link matching sets to its pivot, the candidate with the highest `typicality`."""
    candidates = sets.select(
        F.explode("near_homes").alias("home"),
        F.struct("typicality", "node").alias("own"),
    )
    pivot_nodes = (
        candidates.groupBy("home")
        .agg(F.max("own")["node"].alias("node"))
        .join(homes, "home", "left_semi")
    )
    pivots = pivot_nodes.join(
        sets.select("node", F.struct("node", "size", "shingles").alias("pivot")), "node"
    )
    pairs = salted_join(
        sets, pivots.drop("node"), homes, spread_by=["set_id"], rows_per_piece=100
    )
    overlap = F.size(F.array_intersect("shingles", "pivot.shingles"))
    min_overlap = ceil_fraction_of(
        F.col("size") + F.col("pivot.size"), threshold / (1 + threshold)
    )
    return pairs.filter(overlap >= min_overlap).select(
        "node", F.col("pivot.node").alias("neighbour")
    )


def _find_candidate_rows(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the `row` key of every document that passes the prefix filter and so may have a link.

    If two sets have `o` shingles in common, the `k` smallest of those are among the `size - o + k` smallest of each.
    A linked document therefore shares many hashes of its sorted prefix with the prefixes of other documents.
    """
    overlap_ratio = similarity.share
    width = similarity.shingle_words

    def ceil_fraction(sizes: np.ndarray, fraction: Fraction) -> np.ndarray:
        return -(-sizes * fraction.numerator // fraction.denominator)

    def extract_prefix_hashes(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(find_words(batch["text"], _WHITESPACE), width)
        sizes = np.array([len(shingles) for shingles in sets])
        min_overlaps = ceil_fraction(sizes, overlap_ratio)
        prefix_lengths = sizes - min_overlaps + ceil_fraction(sizes, overlap_ratio / 8)
        return pa.record_batch(
            {
                "row": np.repeat(batch["row"].to_numpy(), prefix_lengths),
                "needed": np.repeat(
                    ceil_fraction(min_overlaps, overlap_ratio / 8).astype(np.int32),
                    prefix_lengths,
                ),
                "fingerprint": np.concatenate(
                    [
                        shingles[:length]
                        for shingles, length in zip(sets, prefix_lengths.tolist())
                    ]
                ),
            }
        )

    shared_hashes = mark_repeats(
        texts.select("row", "text"),
        extract_prefix_hashes,
        "row bigint, needed int, fingerprint bigint",
    )
    return (
        shared_hashes.groupBy("row")
        .agg((F.count("*") >= F.min("needed")).alias("suspect"))
        .filter("suspect")
    )


def _with_shingles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute `n_shingles` and a shingle set `digest` for every row. Only candidate rows also get `shingles`."""
    width = similarity.shingle_words

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(find_words(batch["text"], _WHITESPACE), width)
            candidate_sets = [
                shingles if is_candidate else shingles[:0]
                for shingles, is_candidate in zip(sets, batch["suspect"].to_pylist())
            ]
            offsets = lengths_to_offsets([len(shingles) for shingles in candidate_sets])
            null_mask = batch["suspect"].is_null()
            # Empty sets must not match each other, so seed their digests with the row key.
            seeds = (
                0 if len(shingles) else row % 2**64
                for shingles, row in zip(sets, batch["row"].to_pylist())
            )
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in ("doc_id", *DOC_KEY)},
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles, seed)
                        for shingles, seed in zip(sets, seeds)
                    ],
                    "shingles": pa.ListArray.from_arrays(
                        offsets, np.concatenate(candidate_sets), mask=null_mask
                    ),
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("bigint"), *key_columns(), F.col("text").cast("string")
    )
    texts = texts.withColumn("row", F.xxhash64(*DOC_KEY))
    flagged = texts.join(
        materialize(_find_candidate_rows(texts, similarity)).hint("merge"),
        "row",
        "left",
    )
    schema = "doc_id bigint, doc bigint, version bigint, n_shingles bigint, digest binary, shingles array<bigint>"
    return flagged.mapInArrow(shingle_batches, schema)


def _sort_shingles_by_frequency(
    distinct_sets: DataFrame, overlap_ratio: Fraction
) -> DataFrame:
    """Return the sets with enough shared `shingles`, keeping only those shingles, rarest first, and add a blocking key.

    The blocking key, `home`, is the smallest typical shingle, meaning one whose frequency is close to the set's median.
    Near-duplicates usually get the same key, because both their own edits and boilerplate are excluded. `near_homes`
    holds the smallest few typical shingles, and `typicality` is the count of typical shingles minus that of the rest.
    """
    tokens = distinct_sets.select("set_id", F.explode("shingles").alias("shingle"))
    counts = materialize(tokens.groupBy("shingle").count().filter("count > 1"))
    sorted_shingles = F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias(
        "shared"
    )
    shared = (
        salted_join(tokens, counts, counts, spread_by=["set_id"])
        .groupBy("set_id")
        .agg(sorted_shingles)
    )
    sets = distinct_sets.select("set_id", "node", "copies", "size").join(
        shared, "set_id"
    )

    def select_typical_shingles(median: Column) -> Column:
        return F.filter(
            "shared", lambda token: token["count"].between(median / 2, median * 2)
        )["shingle"]

    median = F.col("shared")[F.shiftright(F.size("shared"), 1)]["count"]
    candidates = sets.filter(
        F.size("shared") >= ceil_fraction_of(F.col("size"), overlap_ratio)
    )
    derived_columns = {
        "shingles": F.col("shared.shingle"),
        "home": F.col("typical")[0],
        "near_homes": F.slice("typical", 1, _NUM_CANDIDATE_BLOCKING_KEYS),
        "typicality": 2 * F.size("typical") - F.col("size"),
    }
    candidates = candidates.withColumn(
        "typical", F.sort_array(let(median, select_typical_shingles))
    )
    return candidates.withColumns(derived_columns).drop("shared", "typical")


def _set_weight(size: Column) -> Column:
    return F.greatest(size, F.lit(_MIN_SET_WEIGHT))


def _assign_blocks(sets: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition the sets of each blocking key into as many blocks as their total weight requires."""
    n_blocks = F.ceil(F.sum(_set_weight(F.col("size"))) / block_shingles)
    key_stats = sets.groupBy("home").agg(
        F.count("*").alias("n_sets"), n_blocks.alias("n_blocks")
    )
    joined = salted_join(
        sets, key_stats.drop("n_sets"), key_stats.drop("n_blocks"), spread_by=["set_id"]
    )
    block = F.xxhash64("home", F.pmod(F.xxhash64("node"), F.col("n_blocks")))
    return joined.withColumn("block", block).drop("home", "n_blocks")


def _prefix_shingles(overlap_ratio: Fraction, common: int) -> Column:
    """Return the rarest-first prefix that contains the first `common` shingles of any overlap reaching `overlap_ratio`."""
    return F.slice(
        "shingles",
        1,
        F.greatest(
            F.size("shingles")
            - ceil_fraction_of(F.col("size"), overlap_ratio)
            + common,
            F.lit(0),
        ),
    )


def _subset_hashes(items: Column, size: int, *selected: Column) -> Column:
    """Hash every `size`-element subset of an array."""
    if size == 1:
        return F.transform(items, lambda item: F.xxhash64(*selected, item))

    def extend_subsets(values: Column) -> Column:
        return F.transform(
            values,
            lambda item, i: _subset_hashes(
                F.slice(values, i + 2, F.size(values)), size - 1, *selected, item
            ),
        )

    return F.flatten(let(items, extend_subsets))


def choose_size_boundary(sets: DataFrame, similarity: SimilarityConfig) -> int:
    """Return the size boundary between subset enumeration and inverted list scans that minimizes the total row count.

    Sizes are rounded up to a power of the square root of two, so at most 62 sums are collected to the driver.
    """
    size_class = F.floor(F.pow(2.0, F.ceil(2 * F.log2("size")) / 2))
    bucketed = sets.withColumn("size_class", size_class)
    prefix_length = F.size(_prefix_shingles(similarity.share, similarity.subset_size))
    n_subsets = reduce(
        mul, ((prefix_length - i) / (i + 1) for i in range(similarity.subset_size))
    )
    enumeration_costs = bucketed.select(
        "size_class", (n_subsets - prefix_length).alias("extra")
    )

    postings = bucketed.select(
        "block",
        "size_class",
        F.explode(_prefix_shingles(similarity.share, 1)).alias("shingle"),
    )
    block_counts = postings.groupBy("shingle", "size_class").agg(
        F.count_distinct("block").cast("double").alias("blocks")
    )
    n_other_blocks = F.sum("blocks").over(Window.partitionBy("shingle")) - 1
    scan_savings = block_counts.select(
        "size_class", (-F.col("blocks") * n_other_blocks).alias("extra")
    )

    cost_deltas = sorted(
        enumeration_costs.unionByName(scan_savings)
        .groupBy("size_class")
        .agg(F.sum("extra"))
        .collect()
    )
    costs = accumulate((delta for _, delta in cost_deltas), initial=0)
    return min(zip(costs, [0, *(size for size, _ in cost_deltas)]))[1]


def _build_tiles(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """For each `block` and `origin` block, list the origin's sets (`visitors`) that share a signature with the block.

    The larger set of a pair probes the block of the smaller one, and its size determines the signature type to join on.
    """
    boundary = (
        choose_size_boundary(sets, similarity)
        if similarity.boundary is None
        else similarity.boundary
    )
    size = F.col("size")
    subset_size = similarity.subset_size
    too_small = ceil_fraction_of(size, similarity.share) < subset_size

    def explode_signatures(
        overlap_ratio: Fraction, use_subsets: Column, use_lists: Column
    ) -> Column:
        subsets = F.when(
            use_subsets,
            _subset_hashes(_prefix_shingles(overlap_ratio, subset_size), subset_size),
        ).otherwise(F.array())
        return F.explode(
            F.concat(
                subsets,
                F.when(use_lists, _prefix_shingles(overlap_ratio, 1)).otherwise(
                    F.array()
                ),
            )
        ).alias("signature")

    probe_by_subsets = (size <= boundary) & ~too_small
    index_in_lists = (
        size >= ceil_fraction_of(F.lit(min(boundary + 1, 2**31 - 1)), similarity.share)
    ) | too_small
    block_columns = [name for name in ("cluster", "block") if name in sets.columns]
    index = sets.select(
        *block_columns,
        "size",
        explode_signatures(
            similarity.share_of_smaller, size <= boundary, index_in_lists
        ),
    )
    index = index.groupBy("signature", *block_columns).agg(
        F.min(size).alias("least"), F.max(size).alias("most")
    )
    probes = sets.select(
        *block_columns,
        "set_id",
        "size",
        explode_signatures(similarity.share, probe_by_subsets, ~probe_by_subsets),
    )
    probes = probes.groupBy("signature", *block_columns)
    probes = probes.agg(F.collect_list(F.struct("set_id", "size")).alias("visitors"))

    def passes_size_filter(probe: Column) -> Column:
        return (probe["size"] >= F.col("least")) & (
            ceil_fraction_of(probe["size"], similarity.share) <= F.col("most")
        )

    matches = _join_on_signatures(probes.withColumnRenamed("block", "origin"), index)
    matches = matches.withColumn(
        "visitors", F.sort_array(F.filter("visitors", passes_size_filter))
    )
    distinct_probes = F.array_distinct(F.flatten(F.collect_set("visitors")))
    return (
        matches.groupBy("block", "origin")
        .agg(distinct_probes.alias("visitors"))
        .filter(F.size("visitors") > 0)
    )


def _join_on_signatures(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Join on `signature`, matching probes to other clusters first so blocks of the same cluster are never paired."""
    if "cluster" not in index.columns:
        return probes.join(index, "signature")
    index = materialize(index.withColumnRenamed("cluster", "target"))
    probe_targets = probes.join(
        index.select("signature", "target").distinct(), "signature"
    )
    is_cross_cluster = (F.col("cluster") != F.col("target")) | (
        F.col("cluster") == _NO_CLUSTER
    )
    return probe_targets.filter(is_cross_cluster).join(index, ["signature", "target"])


def _compare(
    sets: DataFrame, tiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Group each block with its probe sets, salted by `lane` to limit the group size, and verify the candidate links."""
    weighted_tiles = materialize(
        tiles.withColumn("weight", array_sum(F.transform("visitors.size", _set_weight)))
    )
    salt_counts = weighted_tiles.groupBy("block").agg(
        F.ceil(F.sum("weight") / similarity.block_shingles).alias("n_lanes")
    )
    probe_ids = weighted_tiles.join(salt_counts, "block").select(
        "block", "n_lanes", F.explode("visitors.set_id").alias("set_id")
    )
    probes = (
        sets.drop("block")
        .join(probe_ids, "set_id")
        .withColumn("lane", F.expr("pmod(xxhash64(node), n_lanes)"))
    )
    members = sets.join(salt_counts, "block").withColumn(
        "lane", F.expr("explode(sequence(0L, n_lanes - 1))")
    )
    combined = members.withColumn("is_member", F.lit(True)).unionByName(
        probes.withColumn("is_member", F.lit(False))
    )
    threshold = similarity.share
    grouped = repartition_across_cluster(
        combined.drop("set_id", "n_lanes"), "block", "lane"
    ).groupBy("block", "lane")
    return grouped.applyInArrow(
        lambda tile: compare_tile(tile, threshold), LINKS_SCHEMA
    )
