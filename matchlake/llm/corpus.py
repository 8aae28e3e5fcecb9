"""What the corpus operators share: their tables, the identity of a document, and how findings rejoin the texts.

Documents are rows with a `doc_id` and a `text`. Ids may be null or repeat, so a document is identified by its id
together with a hash of its text. Rows equal in both get equal results. Operators that return the input's columns
replace those that have the name of one of their own, and leave all others alone.
"""

from collections.abc import Callable
from functools import wraps
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.scratch import materialize, scratch_scope, work_folder
from matchlake.session import session_options

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}

# The columns that identify a document. They are never null and sort by id, with null ids last.
DOC_KEY = ("doc", "version")
NULL_ID = 2**63 - 1

_STAGE_OPTIONS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A written table cuts the lineage, so the shuffle files that led to it are not needed for recovery.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of `TABLES`, from `<folder>/<name>.parquet`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        f"{folder.rstrip('/')}/{name}.parquet"
    )


def key_columns() -> list[Column]:
    """The columns of `KEY`, computed from `doc_id` and `text`."""
    doc = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID))
    return [doc.alias("doc"), F.xxhash64(F.isnull("doc_id"), "text").alias("version")]


def keyed_texts(docs: DataFrame) -> DataFrame:
    """`KEY` and the text of every row."""
    return docs.select(*key_columns(), F.col("text").cast("string").alias("text"))


def unique_column_name(rows: DataFrame, stem: str) -> str:
    """A column name that `rows` does not have."""
    taken = {name.lower() for name in rows.columns}
    return next(name for number in count() if (name := f"_{stem}{number}") not in taken)


def join_doc_results(
    docs: DataFrame, findings: DataFrame, how: str = "left", once: bool = False
) -> DataFrame:
    """Join documents with a table that has `KEY` once at most. With `once`, repeated rows are reduced to one.

    Findings grow with the corpus, so they are never broadcast.
    """
    names = [unique_column_name(docs, name) for name in DOC_KEY]
    added = [name for name in findings.columns if name not in DOC_KEY]
    keyed = docs.withColumns(dict(zip(names, key_columns()))).drop(*added)
    if once:
        keyed = keyed.dropDuplicates(names)
    return keyed.join(
        findings.withColumnsRenamed(dict(zip(DOC_KEY, names))).hint("merge"), names, how
    ).drop(*names)


def apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator only for its effect on the rows and their `text`. All other columns come back unchanged."""
    names = [
        name if name in ("doc_id", "text") else f"_column{n}"
        for n, name in enumerate(docs.columns)
    ]
    return operator(docs.toDF(*names)).select(*names).toDF(*docs.columns)


def staged(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a function of a DataFrame store its result in the shared folder, and remove its other tables."""

    @wraps(step)
    def run(rows: DataFrame, *arguments, **options) -> DataFrame:
        spark = rows.sparkSession
        path = work_folder(spark, step.__name__.lstrip("_"))
        with scratch_scope(spark), session_options(spark, _STAGE_OPTIONS):
            result = step(rows, *arguments, **options)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return run


def bounded_sample(labelled: DataFrame, max_rows: int) -> DataFrame:
    """At most `max_rows` of a table with one row per `doc_id`, chosen by a hash of the id and safe to broadcast."""
    share = (2 * max_rows + 100) / max(labelled.count(), 1)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) / 2**40
    return F.broadcast(
        materialize(
            labelled.filter(draw < share).orderBy(draw, "doc_id").limit(max_rows)
        )
    )
