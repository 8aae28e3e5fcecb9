"""Exact top-k game similarity search, using an inverted index with score-bound pruning.

The catalogue is sharded by vector norm, and each shard's index is written once. Each task holds one shard's games in
memory and streams the stored indexes, which avoids shuffling every game once per shard. A game searches its home
shard first to get a lower bound on its top-k scores. It then searches only the shards whose norms can reach that
threshold, which rises as better matches are found. Within a shard, it skips the posting lists of its most frequent
terms as long as those terms together cannot produce a match (MaxScore, Turtle and Flood, 1995). Pruning is lossless,
so shard size affects the cost but never the result.
"""

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.models.terms import extract_game_terms
from matchlake.operators.games import current_games
from matchlake.operators.joins import salted_join
from matchlake.operators.ordered import Ordering, with_row_number
from matchlake.scratch import materialize, materialize_and_measure, work_folder
from matchlake.session import repartition_across_cluster

# Scores are rounded to nine decimals, so bounds use a tolerance larger than the rounding error.
_DECIMALS, _SLACK = 9, 1e-8

# Batch limits: games scored together (one per bit of a 64-bit mask) and approximate number of list entries read.
_GAMES_AT_ONCE, _ENTRIES_AT_ONCE = 64, 1 << 17

# Dtypes of the shard index arrays. They are stored as binary so that Spark skips per-element conversion.
_ARRAY_DTYPES = {"ids": "<i8", "lengths": "<f8", "terms": "<i8", "weights": "<f8"}
_ARRAY_DTYPES |= dict.fromkeys(("terms_of", "n_terms", "games_of", "n_games"), "<i4")


def recommend_similar_games(
    records: DataFrame, per_game: int = 5, shard_size: int = 4096
) -> DataFrame:
    """Return each game's top matches by cosine similarity of IDF-weighted summary words, platforms and engines.

    Ties are broken by ascending id. A game that shares no terms with any other gets one row with a null recommendation.
    """
    terms = extract_game_terms(F.col("summary"), "platforms", "game_engines")
    games, counts = materialize_and_measure(
        repartition_across_cluster(current_games(records), "id").select(
            "id", "name", terms.alias("terms")
        ),
        games=F.count("*"),
    )
    vectors = _assign_shards(
        materialize(_build_term_vectors(games, counts["games"])), shard_size
    )
    matches = _find_top_matches(
        vectors, max(1, math.ceil(counts["games"] / shard_size)), per_game
    )
    recommendations = matches.join(
        games.selectExpr("id AS similar_id", "name AS similar_name"), "similar_id"
    )
    return games.join(recommendations, "id", "left").select(
        "id", "name", "rank", "similar_id", "similar_name", "score"
    )


def _build_term_vectors(games: DataFrame, game_count: int) -> DataFrame:
    """Return each game's hashed `terms` (most frequent first), squared `weights` and L2 norm (`length`)."""
    postings = games.select("id", F.explode("terms").alias("text")).select(
        "id", F.xxhash64("text").alias("term")
    )
    frequencies = postings.groupBy("term").agg(F.count("*").alias("games"))
    weighted = salted_join(postings, frequencies, frequencies, spread_by=["id"])
    vector = F.sort_array(
        F.collect_list(
            F.struct(
                F.pow(F.log1p(game_count / F.col("games")), 2).alias("weight"), "term"
            )
        )
    )
    vectors = (
        repartition_across_cluster(weighted, "id")
        .groupBy("id")
        .agg(vector.alias("vector"))
    )
    norm_expr = "sqrt(aggregate(vector.weight, 0D, (total, weight) -> total + weight)) AS length"
    return vectors.selectExpr(
        "id", "vector.term AS terms", "vector.weight AS weights", norm_expr
    )


def _assign_shards(vectors: DataFrame, shard_size: int) -> DataFrame:
    norm_ordering = Ordering(
        [], ["id"], [F.floor(F.log("length") * 100), F.shiftright(F.xxhash64("id"), 58)]
    )
    numbered = with_row_number(vectors, norm_ordering, "place")
    return numbered.withColumn(
        "shard", F.expr(f"int((place - 1) DIV {shard_size})")
    ).drop("place")


def _find_top_matches(vectors: DataFrame, n_shards: int, per_game: int) -> DataFrame:
    """Return each game's ranked matches. The cross join runs one task per shard, and each task scans all indexes."""
    schema = ", ".join(["shard int", *(f"{name} binary" for name in _ARRAY_DTYPES)])
    index_rows = (
        repartition_across_cluster(vectors, "shard")
        .groupBy("shard")
        .applyInArrow(lambda games: _build_shard_index(games, per_game), schema)
    )
    # Write one file per index so that a scan holds only one in memory at a time.
    index_rows.write.option("maxRecordsPerFile", 1).parquet(
        folder := work_folder(vectors.sparkSession, "indexes")
    )
    stored = vectors.sparkSession.read.schema(schema).parquet(folder)
    indexes = stored.select("shard", F.struct(*_ARRAY_DTYPES).alias("index"))
    home_indexes = indexes.repartitionById(n_shards, "shard").toDF("home", "own")
    pairs = indexes.coalesce(1).hint("shuffle_replicate_nl").crossJoin(home_indexes)
    return pairs.mapInArrow(
        partial(_search, per_game=per_game),
        "id bigint, rank int, similar_id bigint, score double",
    )


def _build_shard_index(games: pa.Table, per_game: int) -> pa.Table:
    """Serialize a shard's forward and inverted indexes into one row, using shard-local game and term indices.

    Games with identical terms always tie, so only the first few can be recommended and need posting list entries.
    """
    games = games.sort_by("id")
    term_lists = games["terms"].combine_chunks()
    terms, first_indices, terms_of = np.unique(
        term_lists.flatten().to_numpy(), return_index=True, return_inverse=True
    )
    n_terms = term_lists.value_lengths().to_numpy()
    seen_counts = Counter()
    is_eligible = []
    for terms_key in map(
        np.ndarray.tobytes, np.split(terms_of, np.cumsum(n_terms)[:-1])
    ):
        is_eligible.append(seen_counts[terms_key] <= per_game)
        seen_counts[terms_key] += 1
    is_indexed = np.repeat(is_eligible, n_terms)
    posting_terms = terms_of[is_indexed]
    posting_games = np.repeat(np.arange(len(games)), n_terms)[is_indexed]
    arrays = {
        "ids": games["id"].to_numpy(),
        "lengths": games["length"].to_numpy(),
        "terms": terms,
        "weights": games["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()[first_indices],
        "terms_of": terms_of,
        "n_terms": n_terms,
        "games_of": posting_games[np.argsort(posting_terms, kind="stable")],
        "n_games": np.bincount(posting_terms, minlength=len(terms)),
    }
    serialized = {
        name: [values.astype(_ARRAY_DTYPES[name]).tobytes()]
        for name, values in arrays.items()
    }
    return pa.table({"shard": games["shard"][:1], **serialized})


def _search(
    batches: Iterator[pa.RecordBatch], per_game: int
) -> Iterator[pa.RecordBatch]:
    """Run the top-k search for each `home` shard against every paired `index`, starting with its `own` index."""
    searches = {}
    for batch in batches:
        home_shards = batch["home"].to_pylist()
        shards = batch["shard"].to_pylist()
        for home, home_index, shard, index in zip(
            home_shards, batch["own"], shards, batch["index"]
        ):
            if home not in searches:
                searches[home] = _TopKSearch(_ShardIndex(home_index), per_game)
            if shard != home:
                searches[home].visit(_ShardIndex(index))
    yield from (search.matches() for search in searches.values())


class _ShardIndex:
    """A shard's inverted index (term to games) and forward index (game to terms, most frequent first)."""

    def __init__(self, stored: pa.StructScalar):
        arrays = {
            name: np.frombuffer(stored[name].as_py(), dtype)
            for name, dtype in _ARRAY_DTYPES.items()
        }
        self.ids = arrays["ids"]
        self.lengths = arrays["lengths"]
        self.terms = arrays["terms"]
        self.weights = arrays["weights"]
        self.terms_of = _RaggedArray(arrays["terms_of"], arrays["n_terms"])
        self.games_of = _RaggedArray(arrays["games_of"], arrays["n_games"])


class _TopKSearch:
    """Running top-k matches for the games in one shard. Empty slots have a score of -1."""

    def __init__(self, home: _ShardIndex, per_game: int):
        self._home = home
        shape = (len(home.ids), per_game)
        self._ids = np.zeros(shape, np.int64)
        self._scores = np.full(shape, -1.0)
        self._owners = np.repeat(np.arange(len(home.ids)), home.terms_of.sizes)
        # Each shared term contributes its gain divided by the candidate's norm to the score.
        self._gains = home.weights[home.terms_of.entries] / home.lengths[self._owners]
        self._gains_so_far = np.concatenate(
            [row.cumsum() for row in np.split(self._gains, home.terms_of.ends[:-1])]
        )
        self.visit(home)

    def visit(self, index: _ShardIndex) -> None:
        """Search a shard's index and update the top-k matches with any better candidates."""
        home, min_norm = self._home, index.lengths.min()
        thresholds = np.maximum(self._scores.min(axis=1, initial=2) - _SLACK, 0)
        # A term has the same weight in every game, so cosine similarity is at most the smaller norm over the larger.
        upper_bounds = np.minimum(
            index.lengths.max() / home.lengths, home.lengths / min_norm
        )
        # Limit skipped terms to half the threshold so that few candidates need full scoring.
        skip_budgets = np.where(
            upper_bounds >= thresholds, thresholds * min_norm / 2, np.inf
        )
        term_ids = np.searchsorted(index.terms, home.terms)
        term_ids[index.terms.take(term_ids, mode="clip") != home.terms] = -1
        term_ids = term_ids[home.terms_of.entries]
        is_skipped = self._gains_so_far < np.repeat(skip_budgets, home.terms_of.sizes)
        skipped_gains = np.add.reduceat(
            self._gains * is_skipped, home.terms_of.ends - home.terms_of.sizes
        )
        min_sums = thresholds * min_norm - skipped_gains
        probes = np.flatnonzero(~is_skipped & (term_ids >= 0))
        terms = term_ids[probes]
        gains = self._gains[probes]
        probe_games = self._owners[probes]
        sizes = index.games_of.sizes[terms]
        n_games = len(index.ids)
        sums = np.zeros(_GAMES_AT_ONCE * n_games)
        for start, stop in _batch_ranges(
            np.bincount(probe_games, sizes), _GAMES_AT_ONCE
        ):
            batch = slice(*probe_games.searchsorted((start, stop)))
            cells = index.games_of.gather(terms[batch]) + (
                (probe_games[batch] - start) * n_games
            ).repeat(sizes[batch])
            np.add.at(sums, cells, gains[batch].repeat(sizes[batch]))
            candidate_cells = cells[
                sums.take(cells) >= min_sums[probe_games[batch]].repeat(sizes[batch])
            ]
            if len(candidate_cells) > len(sums) // 16:
                matrix = sums.reshape(-1, n_games)[: stop - start]
                candidate_cells = self._leaders(
                    matrix,
                    thresholds[start:stop],
                    skipped_gains[start:stop],
                    index.lengths,
                )
            candidate_cells.sort()
            games, candidates = np.divmod(candidate_cells + start * n_games, n_games)
            keep_mask = (
                sums[candidate_cells] + skipped_gains[games]
                >= thresholds[games] * index.lengths[candidates]
            )
            keep_mask[1:] &= candidate_cells[1:] != candidate_cells[:-1]
            sums[cells] = 0
            if keep_mask.any():
                games = games[keep_mask]
                candidates = candidates[keep_mask]
                scores = self._cosines(index, term_ids, games, candidates)
                is_match = (scores >= thresholds[games]) & (
                    index.ids[candidates] != home.ids[games]
                )
                self._keep_best(
                    games[is_match], index.ids[candidates[is_match]], scores[is_match]
                )

    def matches(self) -> pa.RecordBatch:
        """Return the ranked matches for every game, omitting empty slots."""
        games, slots = filled = np.nonzero(self._scores >= 0)
        columns = [
            self._home.ids[games],
            (slots + 1).astype(np.int32),
            self._ids[filled],
            self._scores[filled],
        ]
        return pa.record_batch(columns, ["id", "rank", "similar_id", "score"])

    def _leaders(
        self,
        sums: np.ndarray,
        thresholds: np.ndarray,
        skipped_gains: np.ndarray,
        norms: np.ndarray,
    ) -> np.ndarray:
        """Tighten thresholds using the top partial scores (self-match included) and return the remaining cells."""
        if (count := self._scores.shape[1] + 1) <= len(norms):
            thresholds = np.maximum(
                thresholds, np.sort(sums / norms)[:, -count] - _SLACK
            )
        return np.flatnonzero(
            (sums > 0) & (sums + skipped_gains[:, None] >= thresholds[:, None] * norms)
        )

    def _cosines(
        self,
        index: _ShardIndex,
        term_ids: np.ndarray,
        games: np.ndarray,
        candidates: np.ndarray,
    ) -> np.ndarray:
        """Compute the full cosine similarity of each (game, candidate) pair.

        `games` must be sorted and belong to one batch. `term_ids` gives the positions of their terms in `index`.
        """
        batch = slice(*self._owners.searchsorted((games[0], games[-1] + 1)))
        # One bitmask per term, marking the games that contain it. The last mask collects terms missing from the index.
        term_masks = np.zeros(len(index.terms) + 1, np.int64)
        scores = np.empty(len(games))
        np.add.at(term_masks, term_ids[batch], 1 << (self._owners[batch] - games[0]))
        sizes = index.terms_of.sizes[candidates]
        bits = 1 << (games - games[0])
        norms = self._home.lengths[games]
        for start, stop in _batch_ranges(sizes, len(games)):
            terms = index.terms_of.gather(candidates[start:stop])
            pairs = np.arange(start, stop).repeat(sizes[start:stop])
            shared = np.flatnonzero(term_masks.take(terms) & bits.take(pairs) != 0)
            terms, pairs = terms[shared], pairs[shared]
            scores[start:stop] = np.bincount(
                pairs - start, index.weights[terms] / norms[pairs], stop - start
            )
        return (scores / index.lengths[candidates]).round(_DECIMALS)

    def _keep_best(
        self, games: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        if not len(games):
            return
        updated_games = np.unique(games)
        per_game = self._scores.shape[1]
        games = np.append(games, updated_games.repeat(per_game))
        ids = np.append(ids, self._ids[updated_games])
        scores = np.append(scores, self._scores[updated_games])
        order = np.lexsort((ids, -scores, games))
        top_k = order[
            games[order].searchsorted(updated_games)[:, None] + np.arange(per_game)
        ]
        self._ids[updated_games], self._scores[updated_games] = (
            ids[top_k],
            scores[top_k],
        )


class _RaggedArray:
    """Variable-length integer lists stored in one flat array."""

    def __init__(self, entries: np.ndarray, sizes: np.ndarray):
        self.entries = entries.astype(np.int64)
        self.sizes = sizes.astype(np.int64)
        self.ends = self.sizes.cumsum()

    def gather(self, indices: np.ndarray) -> np.ndarray:
        """Return the concatenated entries of the lists at `indices`."""
        sizes = self.sizes[indices]
        offsets = (self.ends[indices] - sizes.cumsum()).repeat(sizes)
        return self.entries.take(offsets + np.arange(len(offsets)))


def _batch_ranges(sizes: np.ndarray, max_items: int) -> Iterator[tuple[int, int]]:
    """Yield ranges limited to `max_items` items and roughly `_ENTRIES_AT_ONCE` entries. Skip ranges with no entries."""
    ends, start = sizes.cumsum(), 0
    while start < len(sizes):
        offset = ends[start] - sizes[start]
        stop = min(
            start + max_items,
            ends.searchsorted(offset + _ENTRIES_AT_ONCE) + 1,
            len(sizes),
        )
        if ends[stop - 1] > offset:
            yield start, stop
        start = stop
