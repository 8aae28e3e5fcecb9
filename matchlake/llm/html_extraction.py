"""Extract the main text of web pages using per-host voting on the content path.

Scoring a page in isolation is unreliable: a long comment thread can outscore a short article. However, a host usually
builds its pages from a few templates. Each page therefore scores its containers by non-link text and votes for the
top-scoring path. Spark aggregates the votes per host, and a second pass extracts text at the host's winning paths.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.corpus import staged
from matchlake.llm.html_pages import Page
from matchlake.operators.joins import salted_join
from matchlake.scratch import materialize

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)"


def extract_main_text(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.1
) -> DataFrame:
    """Return each row's `page_id`, `url`, main `text`, `n_chars`, and the `path` the text was extracted from.

    The text consists of the article's blocks in document order, joined by two newlines, with character references
    decoded and whitespace collapsed. Menus, headers, footers, sidebars, notices, ads, forms, scripts and comments are
    removed. Each page uses the first winning path that yields text. If it contains none of those paths, or has no
    host, it falls back to its own top-scoring container.

    Malformed HTML is parsed best-effort, with no length or depth limit. Pages with no article, or with null or empty
    `html`, get empty text and a null path. IDs are passed through. Each duplicate row votes and gets its own result.
    """
    winning_paths = host_paths(pages, min_votes, min_share)
    page_counts = winning_paths.select("host", "n_pages")
    pages_with_paths = salted_join(
        _with_hosts(pages),
        winning_paths.drop("n_pages"),
        page_counts,
        ("page_id", "url", "html"),
        "left",
    )

    def extract_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            results = (
                _main_text(page, paths or [])
                for page, paths in zip(_parse_pages(batch), batch["paths"].to_pylist())
            )
            texts, paths = (pa.array(values, pa.string()) for values in zip(*results))
            yield pa.record_batch(
                {
                    "page_id": batch["page_id"],
                    "url": batch["url"],
                    "text": texts,
                    "path": paths,
                }
            )

    schema = (
        pages_with_paths.select("page_id", "url")
        .schema.toNullable()
        .add("text", "string")
        .add("path", "string")
    )
    texts = pages_with_paths.mapInArrow(extract_texts, schema)
    return texts.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "path"
    )


@staged
def host_paths(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.1
) -> DataFrame:
    """Return each `host` with its `n_pages` and winning `paths`, sorted by descending votes, then alphabetically.

    A path needs at least `min_votes` and `min_share` of the host's votes to win. Pages without a host get no paths.
    """
    if not 0 < min_share <= 1:
        raise ValueError(
            "The share of the votes that a path needs lies above 0 and at most at 1."
        )

    def emit_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = pa.array(
                [page.best_path() for page in _parse_pages(batch)], pa.string()
            )
            yield pa.record_batch({"host": batch["host"], "path": paths})

    page_votes = (
        _with_hosts(pages)
        .select("host", "html")
        .mapInArrow(emit_votes, "host string, path string")
    )
    vote_counts = materialize(
        page_votes.groupBy("host", "path").agg(F.count("*").alias("votes"))
    )
    host_totals = vote_counts.groupBy("host").agg(
        F.sum("votes").alias("n_pages"),
        F.expr("sum(votes) FILTER (WHERE path IS NOT NULL)").alias("n_votes"),
    )
    # At most 1 / min_share paths can win, and Spark applies that limit before collecting each host's paths.
    rank = F.row_number().over(
        Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    )
    top_paths = vote_counts.filter("path IS NOT NULL AND host != ''").withColumn(
        "place", rank
    )
    top_paths = top_paths.filter(F.col("place") <= math.ceil(1 / min_share)).groupBy(
        "host"
    )
    top_paths = top_paths.agg(
        F.sort_array(F.collect_list(F.struct("place", "votes", "path"))).alias(
            "leaders"
        )
    )
    vote_threshold = F.greatest(F.col("n_votes") * min_share, F.lit(min_votes))
    paths = F.filter("leaders", lambda candidate: candidate["votes"] >= vote_threshold)[
        "path"
    ]
    return host_totals.join(top_paths, "host", "left").select(
        "host", "n_pages", paths.alias("paths")
    )


def _with_hosts(pages: DataFrame) -> DataFrame:
    host = F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), _HOST_PATTERN, 1)
    return pages.select(
        "page_id",
        F.col("url").cast("string"),
        F.col("html").cast("string"),
        host.alias("host"),
    )


def _parse_pages(batch: pa.RecordBatch) -> Iterator[Page]:
    for html in batch["html"].cast(pa.large_binary()):
        yield Page((html.as_py() or b"").decode("utf-8-sig", errors="replace"))


def _main_text(page: Page, winning_paths: list[str]) -> tuple[str, str | None]:
    matches_template = False
    for path in winning_paths:
        if text := page.text_at(path):
            return text, path
        matches_template |= text is not None
    path = None if matches_template else page.best_path()
    return (page.text_at(path), path) if path else ("", None)
