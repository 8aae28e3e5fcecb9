"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import data_folder

Row = tuple[int | None, str | None]

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "doc version _doc0 _version0 row col count position line start end size base digest fingerprint shingle words "
    "trusted toxic suspect host paths tie _piece _pieces _measures0 _column2"
).split()

_SYLLABLES = "ba do fi gu ka lé mo nü pa ri so tu wa ze 語".split()


def random_text(seed: int, n_words: int) -> str:
    """Generate random words. Texts from different seeds share almost no bigrams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with new tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_rows() -> list[Row]:
    """Return rows covering null, empty, blank and very long text; null, negative and reused IDs; and duplicates."""
    duplicate_row = (9005, random_text(901, 120))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n\x0b\x0c\r \n"),
        (9003, "\n".join(random_text(1000 + n, 100) for n in range(1500))),
        (None, random_text(902, 80)),
        (None, random_text(903, 80)),
        (None, None),
        (9004, random_text(904, 70)),
        (9004, random_text(905, 70)),
        (-7, "ÉCOLE École école \x00 İ ß 😀😀 <|endoftext|> it's"),
        duplicate_row,
        duplicate_row,
    ]


def create_corpus_df(
    spark: SparkSession, rows: Iterable[Row], id_col: str = "doc_id"
) -> DataFrame:
    schema = pa.schema([(id_col, pa.int64()), ("text", pa.string())])
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that collide with internal column names, each with its own name as the value."""
    return df.withColumns(
        {name: F.lit(name) for name in (*INTERNAL_COLUMN_NAMES, *extra_names)}
    )


def assert_clashing_columns_preserved(result: DataFrame) -> None:
    assert [
        tuple(row) for row in result.select(*INTERNAL_COLUMN_NAMES).distinct().collect()
    ] == [tuple(INTERNAL_COLUMN_NAMES)]


def read_parquet_rows(table: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    return list(
        zip(
            *pq.read_table(
                f"{data_folder(scale)}/{table}.parquet", columns=list(columns)
            )
            .to_pydict()
            .values()
        )
    )


def rows_match(result: DataFrame, expected: Iterable[tuple]) -> bool:
    """Compare rows ignoring order. Fail on the first mismatch, otherwise return whether the row counts match."""
    actual = sorted(map(tuple, result.collect()), key=repr)
    expected = sorted(expected, key=repr)
    for actual_row, expected_row in zip(actual, expected):
        assert (
            actual_row == expected_row
        ), f"{actual_row!r:.300} != {expected_row!r:.300}"
    return len(actual) == len(expected)


def get_executed_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()
