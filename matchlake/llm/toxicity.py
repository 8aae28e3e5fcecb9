"""A toxicity classifier regularised to avoid false positives on identity terms.

The model is a sparse logistic regression on words and word prefixes, which also match inflected forms. Each labelled
sentence with an identity term is paired with counterfactuals that substitute other terms, and training penalises the
squared logit difference (Garg et al., "Counterfactual Fairness in Text Classification through Robustness", 2019).
Weights are non-negative, so padding an insult with harmless text cannot lower its score.

Spark counts, selects and extracts features from a bounded sample of labelled documents. Only the distinct feature
vectors of that sample are collected for the solver. Scoring is a single pass over the texts without a shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.arrays import (
    distinct,
    find_words,
    hash_ranges,
    lengths_to_offsets,
    find_segment_indices,
    shingle_sets,
    slices,
)
from matchlake.llm.corpus import bounded_sample
from matchlake.scratch import materialize_and_measure, scratch_scope

# Identity terms grouped by category. A term is only substituted with others from the same tuple.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "latino",
        "white",
    ),
    (
        "american",
        "chinese",
        "french",
        "german",
        "indian",
        "mexican",
        "nigerian",
        "russian",
        "turkish",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "straight",
        "transgender",
    ),
    ("blind", "deaf", "disabled", "elderly", "young"),
    ("citizens", "foreigners", "immigrants", "refugees"),
    ("female", "male", "nonbinary"),
    ("man", "woman"),
    ("men", "women"),
)

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_STEM_BYTES = (4, 5, 6)
_SENTENCE_PATTERN = r"[^.!?\n]+"


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression parameters: feature hashes in ascending order, their weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null is treated as empty text."""
        features = self.features
        weights = self.weights
        bias = self.bias

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            logits = [np.empty(0)]
            for batch in slices([pa.record_batch({"text": texts})]):
                rows, columns, values = _vectorize(batch["text"], features)
                logits.append(
                    bias + np.bincount(rows, values * weights[columns], len(batch))
                )
            return pa.array(_sigmoid(np.concatenate(logits)))

        return toxicity(text.cast("string"))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing: float = 1.0,
    l1_penalty: float = 0.3,
    max_features: int = 500,
    max_labelled: int = 50_000,
) -> ToxicityModel:
    """Fit the model on at most `max_labelled` documents that have a `toxic` label of 0 or 1 in `labels`.

    `pairing` weights the mean squared logit difference of counterfactual pairs relative to the mean log loss; zero
    disables this regulariser. `l1_penalty` is the L1 coefficient, relative to the log loss summed over documents.

    Null ids and null labels are ignored. An id with conflicting labels is toxic, and only one text is kept per id.
    Exact duplicates and most near-duplicates are removed, so that their incidental words are not learned as toxic.
    Unless both classes are present, the model predicts the smoothed toxic rate for every text.
    """
    labels_by_doc = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    sample = bounded_sample(
        labels_by_doc.agg(F.max(F.col("toxic").cast("boolean")).alias("toxic")),
        max_labelled,
    )
    with scratch_scope(docs.sparkSession):
        labelled = docs.select("doc_id", F.col("text").cast("string")).join(
            sample, "doc_id"
        )
        examples, counts = materialize_and_measure(
            _deduplicate_examples(labelled), all=F.count("*"), toxic=F.count_if("toxic")
        )
        features = _select_features(
            examples, counts["toxic"], counts["all"], max_features
        )
        penalty_matrix = (
            pairing
            * counts["all"]
            * _counterfactual_moments(examples, features, identity_terms)
        )
        weights, bias = _fit_logistic_regression(
            _count_distinct_vectors(examples, features), penalty_matrix, l1_penalty
        )
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add a toxicity `score` and a `predicted` label, which is 1 if the score is at least `threshold` and 0 otherwise.

    The score depends only on the text, which is not truncated. Null and empty texts get the model's lowest score.
    """
    scored = docs.withColumn("score", model.score(F.col("text")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def generate_counterfactuals(
    text: str, identity_terms: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield a lowercase (sentence, counterfactual) pair for each identity term substitution in each sentence."""
    for sentence in re.findall(_SENTENCE_PATTERN, text.lower()):
        for terms in identity_terms:
            for term in (term for term in terms if term in sentence):
                parts = re.split(rf"\b{re.escape(term)}\b", sentence)
                yield from (
                    (sentence, other.join(parts))
                    for other in terms
                    if other != term and len(parts) > 1
                )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _hash_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text offsets, feature hashes) for whole words, then for each stem length."""
    words = find_words(texts, _SEPARATORS)
    yield words.offsets, words.hashes.view(np.int64)
    data = np.frombuffer(words.lowered, np.uint8)
    lengths = words.ends - words.starts
    for size in _STEM_BYTES:
        word_indices = np.flatnonzero(lengths >= size)
        stem_hashes = hash_ranges(
            data, words.starts[word_indices], np.full(len(word_indices), size)
        )
        yield np.searchsorted(word_indices, words.offsets), ~stem_hashes.view(np.int64)


def _vectorize(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse document-term matrix of log2(1 + count), returned in COO format as (rows, columns, values)."""
    prefilter = np.zeros(1 << 18, bool)
    prefilter[features % len(prefilter)] = True
    cells = []
    for offsets, hashes in _hash_features(texts):
        candidates = np.flatnonzero(prefilter.take(hashes & (len(prefilter) - 1)))
        columns = np.searchsorted(features, hashes[candidates])
        is_match = features.take(columns, mode="clip") == hashes[candidates]
        cells.append(
            find_segment_indices(offsets, candidates[is_match]) << 32
            | columns[is_match]
        )
    cells, counts = np.unique(np.concatenate(cells), return_counts=True)
    return cells >> 32, cells & 0xFFFFFFFF, np.log2(1 + counts)


def _deduplicate_examples(labelled: DataFrame) -> DataFrame:
    """Deduplicate texts by id, then by label and minimum shingle hash (MinHash), which most near-duplicates share."""

    @F.arrow_udf("bigint")
    def min_shingle_hash(texts: pa.Array) -> pa.Array:
        batches = slices([pa.record_batch({"text": texts})])
        hash_sets = (
            hashes
            for batch in batches
            for hashes in shingle_sets(find_words(batch["text"], _SEPARATORS), 5)
        )
        return pa.array(
            [hashes[0] if len(hashes) else 0 for hashes in hash_sets], pa.int64()
        )

    min_text = F.min("text").alias("text")
    texts = (
        labelled.groupBy("doc_id", "toxic")
        .agg(min_text)
        .withColumn("least", min_shingle_hash("text"))
    )
    return texts.groupBy("least", "toxic").agg(min_text).drop("least")


def _select_features(
    examples: DataFrame, n_toxic: int, n_examples: int, max_features: int
) -> np.ndarray:
    """Select the top features by log-likelihood ratio among those overrepresented in toxic documents."""
    if not 0 < n_toxic < n_examples:
        return np.empty(0, np.int64)

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4 << 20):
            for toxic in (0, 1):
                hashed = _hash_features(
                    batch["text"].filter(pc.equal(batch["toxic"], bool(toxic)))
                )
                doc_features = [
                    distinct(hashes[a:b])
                    for offsets, hashes in hashed
                    for a, b in pairwise(offsets.tolist())
                ]
                features, counts = np.unique(
                    np.concatenate([np.empty(0, np.int64), *doc_features]),
                    return_counts=True,
                )
                yield pa.record_batch(
                    {
                        "feature": features,
                        "toxic": counts * toxic,
                        "clean": counts * (1 - toxic),
                    }
                )

    counts = examples.mapInArrow(
        count_doc_frequencies, "feature bigint, toxic bigint, clean bigint"
    ).groupBy("feature")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    toxic = F.col("toxic")
    clean = F.col("clean")
    base_rate = n_toxic / n_examples
    toxic_rate = toxic / (toxic + clean)
    llr = toxic * F.ln(toxic_rate / base_rate) + F.coalesce(
        clean * F.ln((1 - toxic_rate) / (1 - base_rate)), F.lit(0)
    )
    selected = (
        counts.filter((toxic > 1) & (toxic_rate > base_rate))
        .orderBy(llr.desc(), "feature")
        .limit(max_features)
    )
    return np.sort(selected.toArrow()["feature"].to_numpy())


def _counterfactual_moments(
    examples: DataFrame, features: np.ndarray, identity_terms: Sequence[Sequence[str]]
) -> np.ndarray:
    """Compute the matrix M such that w'Mw is the mean squared logit difference over counterfactual pairs."""
    term_regex = "|".join(re.escape(term) for terms in identity_terms for term in terms)
    size = len(features) + 1

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((size, size))
        for batch in slices(batches):
            matched = batch["text"].filter(
                pc.match_substring_regex(
                    batch["text"], rf"(?i)(^|\W)({term_regex})(\W|$)"
                )
            )
            pairs = (
                pair
                for text in matched.to_pylist()
                for pair in generate_counterfactuals(text, identity_terms)
            )
            for sentences in _batch_pairs(pairs):
                rows, columns, values = _vectorize(pa.array(sentences), features)
                vectors = np.zeros((len(sentences), size))
                vectors[rows, columns] = values
                # The last column differs by one in every pair, so moments[-1, -1] accumulates the pair count.
                vectors[::2, -1] = 1
                diffs = vectors[::2] - vectors[1::2]
                changed_cols = np.flatnonzero(diffs.any(axis=0))
                moments[np.ix_(changed_cols, changed_cols)] += (
                    diffs[:, changed_cols].T @ diffs[:, changed_cols]
                )
        yield pa.record_batch(
            {"cell": np.flatnonzero(moments), "value": moments[moments != 0]}
        )

    sums = (
        examples.mapInArrow(sum_outer_products, "cell bigint, value double")
        .groupBy("cell")
        .agg(F.sum("value"))
        .toArrow()
    )
    moments = np.zeros((size, size))
    moments.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return moments[:-1, :-1] / max(moments[-1, -1], 1)


def _batch_pairs(pairs: Iterator[tuple[str, str]]) -> Iterator[list[str]]:
    """Flatten sentence pairs into batches of about 1 MB and at most 1,000 sentences."""
    sentences, size = [], 0
    for pair in pairs:
        sentences += pair
        size += 2 * max(len(pair[0]), 1000)
        if size >= 1_000_000:
            yield sentences
            sentences, size = [], 0
    if sentences:
        yield sentences


def _count_distinct_vectors(examples: DataFrame, features: np.ndarray) -> pa.Table:
    """Count the examples per distinct label and feature vector, and collect the result in a deterministic order."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, columns, values = _vectorize(batch["text"], features)
            offsets = lengths_to_offsets(np.bincount(rows, minlength=len(batch)))
            lists = [
                pa.ListArray.from_arrays(offsets, part)
                for part in (columns.astype("i4"), values.astype("f4"))
            ]
            yield pa.record_batch(
                [batch["toxic"], *lists], ["toxic", "columns", "values"]
            )

    vectors = examples.mapInArrow(
        extract_features, "toxic boolean, columns array<int>, values array<float>"
    )
    vector_counts = (
        vectors.groupBy(*vectors.columns)
        .count()
        .withColumn("order", F.xxhash64(*vectors.columns))
    )
    return vector_counts.toArrow().sort_by("order")


def _fit_logistic_regression(
    vectors: pa.Table,
    penalty_matrix: np.ndarray,
    l1_penalty: float,
    max_iter: int = 200,
) -> tuple[np.ndarray, float]:
    """Minimise log loss + w'(penalty_matrix)w + l1_penalty * sum(w) over w >= 0, using Newton coordinate descent."""
    labels = vectors["toxic"].to_numpy().astype(float)
    counts = vectors["count"].to_numpy()
    columns, values = (
        pc.list_flatten(vectors[name]).to_numpy() for name in ("columns", "values")
    )
    order = np.argsort(columns, kind="stable")
    boundaries = np.searchsorted(columns[order], np.arange(1, len(penalty_matrix)))
    all_rows = pc.list_parent_indices(vectors["columns"]).to_numpy()
    by_feature = list(
        zip(
            np.split(all_rows[order], boundaries),
            np.split(values[order].astype(float), boundaries),
        )
    )
    weights = np.zeros(len(penalty_matrix))
    logits = np.zeros(len(labels))
    bias = np.log((counts @ labels + 0.1) / (counts @ (1 - labels) + 0.9))
    for _ in range(max_iter):
        previous_weights = weights.copy()
        for feature, (rows, x) in zip(range(len(weights)), by_feature):
            scores = _sigmoid(bias + logits[rows])
            gradient = (
                (counts[rows] * (scores - labels[rows])) @ x
                + 2 * penalty_matrix[feature] @ weights
                + l1_penalty
            )
            hessian = (
                (counts[rows] * scores * (1 - scores)) @ x**2
                + 2 * penalty_matrix[feature, feature]
                + 0.1
            )
            step = max(min(-gradient / hessian, 0.5), -0.5, -weights[feature])
            weights[feature] += step
            logits[rows] += step * x
        # A single pseudo-observation with label 0.1 keeps the bias finite.
        scores = _sigmoid(bias + logits)
        baseline = _sigmoid(bias)
        step = (counts @ (labels - scores) + 0.1 - baseline) / (
            counts @ (scores * (1 - scores)) + baseline * (1 - baseline)
        )
        bias += np.clip(step, -0.5, 0.5)
        if np.abs(weights - previous_weights).max(initial=abs(step)) < 1e-3:
            break
    return weights, float(bias)
