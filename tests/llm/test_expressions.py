from pyspark.sql import functions as F

from matchlake.llm.expressions import collect_spans


def to_span_tuples(ranges):
    (spans,) = ranges.select(collect_spans(F.col("start"), F.col("end"))).first()
    return [tuple(span) for span in spans]


def test_merges_adjacent_nested_and_duplicate_ranges(spark):
    ranges = [(5, 9), (0, 5), (1, 2), (20, 30), (20, 30), (None, 15), (40, 2**31 - 1)]
    assert to_span_tuples(spark.createDataFrame(ranges, "start int, end int")) == [
        (0, 9),
        (20, 30),
        (40, 2**31 - 1),
    ]


def test_handles_heavily_duplicated_ranges_and_empty_input(spark):
    ranges = spark.range(2_000_000).selectExpr(
        "id % 2 * 10 AS start", "id % 2 * 10 + 3 AS end"
    )
    assert to_span_tuples(ranges) == [(0, 3), (10, 13)]
    assert to_span_tuples(ranges.limit(0)) == []
