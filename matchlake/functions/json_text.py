"""Strict, typed JSON parsing built on `from_json`.

A document must be well-formed in its entirety. A value that does not match its declared type becomes null without
affecting other values. Numbers and booleans are accepted as strings. This works around three `from_json` limitations:

- It ignores trailing content after the first value. The input is therefore parsed as the first element of an array
  whose second element is a sentinel, which the parser reaches only if the input is exactly one complete value.
- It discards an entire array if one element has the wrong type. Arrays of objects are therefore read as arrays of
  strings, and each element is parsed separately.
- It coerces an object or array into a string field, where it is indistinguishable from a string such as "[clan] Ann".
  Strings that start like an object or array are therefore prefixed with a '~' marker, which is stripped after parsing.

The private helpers pass SQL strings rather than columns, since an event has about seventy fields and building each
field's expression through the Python API takes longer than parsing a log.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# Matches the opening quote of a string that starts with '{', '[' or '~', either literal or Unicode-escaped.
_QUOTE_TO_MARK_PATTERN = r'(?<!\\)"(?=[{\[~]|\\u00(?i:7b|5b|7e))'
_MARKED_QUOTE_PATTERN = r'(?<!\\)"~'

# JSON token patterns. Possessive quantifiers prevent backtracking.
_WHITESPACE_PATTERN = r"[ \t\n\r]*+"
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"

# Spark's parser rejects JSON nested more than 1,000 levels deep.
_MAX_NESTING_DEPTH = 990


def is_json_object(column: str) -> Column:
    """Check whether the string is exactly one complete JSON object. The result is never null."""
    parsed_sql = _from_json_sql(
        f"""'[' || {column} || ',{{"_end_":true}}]'""", "array<struct<_end_:boolean>>"
    )
    return F.expr(
        f"{parsed_sql} <=> array(named_struct('_end_', boolean(NULL)), named_struct('_end_', true))"
    )


def is_json_array(column: str) -> Column:
    """Check whether the string is exactly one complete JSON array. The result is never null."""
    return F.expr(_elements(column)).isNotNull()


def json_array_size(column: str) -> Column:
    """Return the number of elements, or null if the string is not exactly one complete JSON array."""
    return F.array_size(F.expr(_elements(column)))


def quote_json_numbers(column: str) -> Column:
    """Quote every JSON number so that it is read verbatim, regardless of length. JSON validity is unchanged."""
    number_pattern = rf"{_NUMBER_PATTERN}(?!{_WHITESPACE_PATTERN}:)"
    return F.regexp_replace(
        column, rf'\G((?:[^"\d-]++|{_STRING_PATTERN})*+)({number_pattern})', '$1"$2"'
    )


def nullify_deeply_nested(column: str) -> Column:
    """Replace arrays and objects below the root with null if the JSON may exceed the parser's nesting limit.

    Each pass replaces only the innermost valid arrays and objects, so JSON validity is unchanged.
    """
    value = rf"{_WHITESPACE_PATTERN}(?:{_STRING_PATTERN}|{_NUMBER_PATTERN}|true|false|null){_WHITESPACE_PATTERN}"
    member = f"{_WHITESPACE_PATTERN}{_STRING_PATTERN}{_WHITESPACE_PATTERN}:{value}"
    innermost = rf"(?:\[(?:{value}(?:,{value})*+|{_WHITESPACE_PATTERN})\]|\{{(?:{member}(?:,{member})*+|{_WHITESPACE_PATTERN})\}})"
    next_innermost = rf'\G((?:\A{_WHITESPACE_PATTERN}[\[{{]|[^"\[{{]++|{_STRING_PATTERN}|(?!{innermost})[\[{{])*+){innermost}'
    num_passes = F.regexp_count(column, F.lit(r"[\[{]")) - _MAX_NESTING_DEPTH
    flattened = F.aggregate(
        F.sequence(F.lit(1), num_passes),
        F.col(column),
        lambda acc, _: F.regexp_replace(acc, next_innermost, "$1null"),
    )
    return F.when((num_passes > 0) & ~is_json_object(column), flattened).otherwise(
        F.col(column)
    )


def explode_json_array(df: DataFrame, column: str) -> DataFrame:
    """Explode a column of JSON arrays into one row per element, replacing it with `position`, `is_object` and `text`.

    A string that is not a complete array produces a single row with the entire string at position -1.
    """
    other_columns = _other_columns(df, column)
    indexed_sql = f"transform({_elements(_mark_strings_sql(column))}, (text, position) -> struct(position, text))"
    fallback_sql = f"array(struct(-1 AS position, {column} AS text))"
    unmarked_sql = f"""CASE
        WHEN position < 0 THEN text
        WHEN left(text, 1) = '~' THEN substr(text, 2)
        WHEN left(text, 1) IN ('{{', '[') AND contains(text, '"~') THEN regexp_replace(text, r'{_MARKED_QUOTE_PATTERN}', '"')
        ELSE coalesce(text, 'null')
    END"""
    return df.selectExpr(
        *other_columns, f"inline(coalesce({indexed_sql}, {fallback_sql}))"
    ).selectExpr(
        *other_columns,
        "position",
        "position >= 0 AND left(text, 1) <=> '{' AS is_object",
        f"{unmarked_sql} AS text",
    )


def parse_json_fields(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Parse a column of valid JSON objects and replace it with the fields of `schema`. Null input gives null fields."""
    other_columns = _other_columns(df, column)
    # The generator blocks predicate pushdown, which would repeat the parse in every downstream filter.
    parsed_df = df.selectExpr(
        *other_columns,
        f"explode(array({_parse_sql(_mark_strings_sql(column), schema)})) AS _parsed",
    )
    field_exprs = (
        f"{_conform_to_type_sql(f'_parsed.{field.name}', field.dataType)} AS {field.name}"
        for field in schema
    )
    return parsed_df.selectExpr(*other_columns, *field_exprs)


def _other_columns(df: DataFrame, column: str) -> list[str]:
    return [f"`{name}`" for name in df.columns if name != column]


def _from_json_sql(expr: str, type_name: str) -> str:
    return f"from_json({expr}, '{type_name}', {_STRICT_JSON_OPTIONS})"


def _elements(expr: str) -> str:
    """Build SQL that parses a complete JSON array into an array of strings, or returns null for any other input."""
    parsed_sql = _from_json_sql(
        f"""'[' || {expr} || ',["_end_"]]'""", "array<array<string>>"
    )
    # Transforming a single-element array binds the parsed value to a lambda variable, so it is evaluated only once.
    return f"transform(array({parsed_sql}), pair -> IF(slice(pair, 2, 2) = array(array('_end_')), pair[0], NULL))[0]"


def _mark_strings_sql(expr: str) -> str:
    """Build SQL that prefixes ambiguous JSON strings with '~'. Substring checks let most inputs skip the regex."""
    precheck_sql = " OR ".join(
        f"""contains({expr}, r'"{prefix}')""" for prefix in ("{", "[", "~", r"\u00")
    )
    return f"""IF({precheck_sql}, regexp_replace({expr}, r'{_QUOTE_TO_MARK_PATTERN}', '"~'), {expr})"""


def _parse_sql(expr: str, schema: StructType) -> str:
    return _from_json_sql(expr, _with_arrays_as_strings(schema).simpleString())


def _with_arrays_as_strings(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _with_arrays_as_strings(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    ):
        return ArrayType(StringType())
    return data_type


def _conform_to_type_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that conforms `_parse_sql` output to `data_type`, stripping markers and parsing objects in arrays."""
    if isinstance(data_type, StringType):
        first_char = f"left({expr}, 1)"
        return f"CASE WHEN {first_char} = '~' THEN substr({expr}, 2) WHEN {first_char} NOT IN ('{{', '[') THEN {expr} END"
    if "string" not in _with_arrays_as_strings(data_type).simpleString():
        return expr
    if isinstance(data_type, StructType):
        field_exprs = (
            f"'{field.name}', {_conform_to_type_sql(f'{expr}.{field.name}', field.dataType)}"
            for field in data_type
        )
        return f"IF({expr} IS NULL, NULL, named_struct({', '.join(field_exprs)}))"
    if isinstance(data_type.elementType, StructType):
        parsed_sql = _parse_sql("_text", data_type.elementType)
        expr = (
            f"transform({expr}, _text -> IF(left(_text, 1) = '{{', {parsed_sql}, NULL))"
        )
    return f"transform({expr}, _element -> {_conform_to_type_sql('_element', data_type.elementType)})"
