"""Column expressions for working with text and text spans."""

import string
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: int, end: int>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark otherwise re-evaluates it per element inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_sum(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def ceil_fraction_of(count: Column, fraction: Fraction) -> Column:
    """Compute `ceil(fraction * count)` with integer arithmetic to avoid floating-point error."""
    scaled = count.cast("bigint") * fraction.numerator + (fraction.denominator - 1)
    return F.call_function("div", scaled, F.lit(fraction.denominator)).cast("int")


def to_exact_fraction(threshold: float) -> Fraction:
    """Convert a threshold in (0, 1] to a fraction without floating-point error, e.g. 0.85 becomes 17/20."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"A threshold lies above 0 and at most at 1, not at {threshold}."
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def collect_spans(start: Column, end: Column) -> Column:
    """Aggregate half-open ranges into a sorted `SPANS_TYPE` array, merging adjacent or overlapping ranges.

    Nulls are skipped. Ranges are deduplicated, so group size is bounded by document size regardless of duplicate rows.
    """

    def unpack_bounds(ranges: Column) -> Column:
        starts = F.transform(
            ranges, lambda packed: F.shiftright(packed, 32).cast("int")
        )
        ends = F.transform(
            ranges, lambda packed: packed.bitwiseAND(2**32 - 1).cast("int")
        )
        return F.struct(starts.alias("starts"), F.sort_array(ends).alias("ends"))

    def merge_ranges(bounds: Column) -> Column:
        merged_starts = F.filter(
            bounds["starts"],
            lambda pos, i: F.coalesce(pos > F.get(bounds["ends"], i - 1), F.lit(True)),
        )
        merged_ends = F.filter(
            bounds["ends"],
            lambda pos, i: F.coalesce(
                pos < F.get(bounds["starts"], i + 1), F.lit(True)
            ),
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda lower, upper: F.struct(lower.alias("start"), upper.alias("end")),
        )

    packed_ranges = F.sort_array(
        F.collect_set(F.shiftleft(start.cast("bigint"), 32) + end)
    )
    return let(let(packed_ranges, unpack_bounds), merge_ranges)


def spans_or_empty(column_name: str) -> Column:
    """Replace nulls in a `SPANS_TYPE` column with an empty array."""
    return F.coalesce(column_name, F.array().cast(SPANS_TYPE))


def total_span_length(spans: Column) -> Column:
    """Sum the span lengths in a `SPANS_TYPE` array."""
    return array_sum(F.transform(spans, lambda span: span["end"] - span["start"]))


def bytes_outside_spans(text: Column, spans: Column) -> Column:
    """Return the UTF-8 bytes of `text` outside the sorted byte `spans`. Null text is treated as empty."""
    return F.array_join(_slices_outside_spans(text, spans), "").cast("binary")


def text_outside_spans(text: Column, spans: Column) -> Column:
    """Remove the sorted byte `spans` from `text`, along with any multibyte characters split by a span boundary."""

    def trim_partial_chars(segment: Column) -> Column:
        return F.when(F.is_valid_utf8(segment), segment).otherwise(
            F.btrim(F.make_valid_utf8(segment), F.lit("�"))
        )

    return F.when(
        F.size(spans) > 0,
        F.array_join(
            F.transform(_slices_outside_spans(text, spans), trim_partial_chars), ""
        ),
    ).otherwise(text)


def _slices_outside_spans(text: Column, spans: Column) -> Column:
    def slice_bytes(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(data))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    return let(F.coalesce(text, F.lit("")).cast("binary"), slice_bytes)
