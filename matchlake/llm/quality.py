"""Keep documents that resemble trusted text more than the raw corpus. Uses only built-in functions.

Tokens are runs of punctuation or runs of other non-whitespace characters. Their unigrams and bigrams are hashed into a
fixed number of buckets, giving one multinomial for the trusted documents and one for the whole corpus (Xie et al.,
"Data Selection for Language Models via Importance Resampling", 2023). A document's score is its mean log-likelihood
ratio between the two, per n-gram. Fitting shuffles only bucket counts. Scoring is a single projection with the ratios
as a literal, so text is never shuffled.
"""

import string
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.corpus import bounded_sample, unique_column_name
from matchlake.llm.expressions import let, array_sum

# Java regexes match explicitly listed characters with a bit set, which is faster than ranges or named classes.
_SPACES = r" \t\n\x0B\f\r"
_PUNCTUATION = "".join(f"\\{char}" for char in string.punctuation)
_WORD_PATTERN = f"[^{_SPACES}]+"
_TOKEN_PATTERN = f"[^{_SPACES}{_PUNCTUATION}]+|[{_PUNCTUATION}]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "score",
)

# Log ratios are stored as integer thousandths of a nat. Their sums are exact, so filtering never depends on rounding.
_LOG_RATIO_SCALE = 1000


@dataclass(frozen=True)
class QualityModel:
    """Log ratio of trusted to raw probability for each bucket, in thousandths."""

    log_ratios: tuple[int, ...]


def fit_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    n_buckets: int = 1 << 15,
    max_trusted: int = 200_000,
    smoothing: float = 10.0,
) -> QualityModel:
    """Fit a model that compares all of `docs` with at most `max_trusted` of those whose `doc_id` is in `trusted`.

    Both multinomials are smoothed with the same weight of the uniform distribution, equal to `smoothing` trusted n-grams
    per bucket, so sparse buckets get a ratio near one. Without trusted text, every ratio is one. Null ids are never
    trusted, and duplicate rows are counted each time they occur.
    """
    sample = bounded_sample(
        trusted.select("doc_id", F.lit(1).alias("trusted")).dropna().distinct(),
        max_trusted,
    )
    ngrams = (
        docs.select("doc_id", "text")
        .join(sample, "doc_id", "left")
        .select("trusted", F.explode(_ngram_hashes()))
    )
    counts = (
        ngrams.groupBy(F.pmod("col", F.lit(n_buckets)))
        .agg(F.count("*"), F.count("trusted"))
        .collect()
    )
    n_raw = sum(row[1] for row in counts)
    n_trusted = sum(row[2] for row in counts)
    log_ratios = [0] * n_buckets
    for bucket, raw_count, trusted_count in counts:
        log_ratios[bucket] = round(
            _LOG_RATIO_SCALE
            * log(
                (trusted_count + smoothing)
                / (raw_count * n_trusted / n_raw + smoothing)
            )
        )
    return QualityModel(tuple(log_ratios))


def assess_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = -0.25,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add quality metrics, a `score` and the `base_failed` and `kept` flags to every row.

    Text is split into words on ASCII whitespace. The metrics are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`
    (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words in trigrams that occur at least twice
    in the text). A document fails the base rules if it has fewer than `min_words` words or more than
    `max_repeat_percent` of them are repeated. Otherwise it is kept if its score is at least `min_score`.
    In a clean corpus, text resembling the trusted set scores about zero, so the default threshold is slightly lower.

    Texts are not truncated. A null or empty text gets zero for all metrics and the score. Each row is evaluated
    independently, regardless of its id.
    """
    metrics_column = unique_column_name(docs, "measures")
    # The generator (explode) blocks pushdown of a later filter on `kept`, which would compute everything twice.
    with_metrics = docs.withColumn(
        metrics_column,
        F.explode(
            F.transform(
                F.array(_extract_matches(_WORD_PATTERN)),
                lambda words: _compute_metrics(words, model),
            )
        ),
    )
    metrics = {name: F.col(metrics_column)[name] for name in _METRIC_COLUMNS}
    too_repetitive = (
        100 * metrics["n_repeat_words"] > max_repeat_percent * metrics["n_words"]
    )
    base_failed = (metrics["n_words"] < min_words) | too_repetitive
    is_kept = ~base_failed & (metrics["score"] >= min_score)
    return with_metrics.withColumns(
        {**metrics, "base_failed": base_failed, "kept": is_kept}
    ).drop(metrics_column)


def _extract_matches(pattern: str) -> Column:
    return F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(pattern), 0)


def _after(values: Column, offset: int) -> Column:
    return F.slice(values, offset + 1, F.size(values))


def _ngram_hashes() -> Column:
    """Return the hashes of the text's unigrams and bigrams."""

    def append_bigrams(hashes: Column) -> Column:
        return F.concat(
            hashes,
            F.transform(
                _after(hashes, 1), lambda second, i: F.xxhash64(hashes[i], second)
            ),
        )

    return let(
        F.transform(_extract_matches(_TOKEN_PATTERN), lambda token: F.xxhash64(token)),
        append_bigrams,
    )


def _compute_metrics(words: Column, model: QualityModel) -> Column:
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    trigrams = F.transform(
        _after(words, 2), lambda third, i: F.xxhash64(words[i], words[i + 1], third)
    )
    counts = (
        F.size(words),
        F.length(F.array_join(words, "")),
        F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        let(lines, lambda items: F.size(items) - F.size(F.array_distinct(items))),
        let(trigrams, _count_words_in_repeated_trigrams),
    )
    values = (
        *(count.cast("bigint") for count in counts),
        let(_ngram_hashes(), lambda ngrams: _quality_score(ngrams, model)),
    )
    return F.struct(
        *(value.alias(name) for name, value in zip(_METRIC_COLUMNS, values))
    )


def _count_words_in_repeated_trigrams(triples: Column) -> Column:
    """Count the words covered by trigrams whose hash occurs more than once. Sorting makes duplicates adjacent."""

    def find_duplicate_starts(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            return (trigram["hash"] == F.get(sorted_trigrams, i - 1)["hash"]) | (
                trigram["hash"] == F.get(sorted_trigrams, i + 1)["hash"]
            )

        return F.sort_array(F.filter(sorted_trigrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return array_sum(
            F.transform(
                starts, lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(3))
            )
        )

    indexed_trigrams = F.transform(
        triples, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
    )
    has_duplicates = F.size(F.array_distinct(triples)) < F.size(triples)
    return F.when(
        has_duplicates,
        let(
            let(F.sort_array(indexed_trigrams), find_duplicate_starts),
            count_covered_words,
        ),
    ).otherwise(0)


def _quality_score(ngrams: Column, model: QualityModel) -> Column:
    log_ratios = F.split(F.lit(",".join(map(str, model.log_ratios))), ",").cast(
        "array<bigint>"
    )
    n_buckets = F.lit(len(model.log_ratios))
    total = F.aggregate(
        ngrams,
        F.lit(0).cast("bigint"),
        lambda acc, ngram: acc + log_ratios[F.pmod(ngram, n_buckets)],
    )
    return total / F.greatest(F.size(ngrams), F.lit(1)) / _LOG_RATIO_SCALE
