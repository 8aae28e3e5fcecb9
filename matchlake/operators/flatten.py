"""Flatten JSON records whose schema is not known in advance.

Nested objects become dotted column names, arrays are not exploded, and empty objects produce no column. The schema is
the union over all records, inferred by a distributed aggregation; only the merged schema is collected to the driver.

Schema inference and value extraction are separate passes, so the JSON is first parsed and materialized as one
variant per row in the `record` column.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    NullType,
    StructField,
    StructType,
    VariantType,
)

from matchlake.scratch import materialize
from matchlake.session import session_options
from matchlake.sources.schemas import DOUBLE, TEXT

KeyPath = tuple[str, ...]

# Prefixes stripped from the flattened column names of match documents, and short aliases for two roster columns.
_STATS_PREFIXES = ("attributes.stats.", "attributes.")
_ROSTER_NAMES = {
    "relationships.team.data": "team_data",
    "relationships.participants.data": "participants_data",
}

_RECORD_OPTIONS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Records are always read back in full, so shredding them into typed Parquet columns would only add overhead.
    "spark.sql.variant.writeShredding.enabled": "false",
}


def record_options(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that sets the parsing session options. Enter it before parsing from multiple threads."""
    return session_options(spark, _RECORD_OPTIONS)


def materialize_records(df: DataFrame) -> DataFrame:
    """Materialize the rows whose variant `record` is an object. For duplicate keys, the last value is kept."""
    with record_options(df.sparkSession):
        return materialize(df.filter(_is_object(F.col("record"))))


def extract_match_records(documents: DataFrame) -> DataFrame:
    """Extract the match record (`data`) from each document that has one."""
    return materialize_records(
        documents.select(
            "match_id", _parse_body_field("data", "variant").alias("record")
        )
    )


def extract_item_records(documents: DataFrame, *item_types: str) -> DataFrame:
    """Extract items of the given types, each with its `position` in the document's full `included` array."""
    items = F.posexplode(_parse_body_field("included", "array<variant>")).alias(
        "position", "record"
    )
    return materialize_records(
        _filter_by_type(documents.select("match_id", items), *item_types)
    )


def extract_event_records(logs: DataFrame) -> DataFrame:
    """Explode each log's `body` into events of all types, indexed by `event_seq`, keeping the log's other columns."""
    events = F.posexplode(F.from_json("body", "array<variant>")).alias(
        "event_seq", "record"
    )
    return materialize_records(logs.select(*logs.drop("body").columns, events))


def text_at(path: str) -> Column:
    """Return the scalar at a dotted path in `record` as a string, or null if the value is an array or object."""
    value = F.try_variant_get("record", f"$.{path}", "variant")
    return F.when(
        ~_is_object(value) & value.try_cast("array<variant>").isNull(),
        value.try_cast(TEXT),
    )


def flatten_participants(items: DataFrame) -> DataFrame:
    """Flatten the participants from `extract_item_records`, stripping the stats and attributes prefixes."""
    return flatten_records(_filter_by_type(items, "participant"), _STATS_PREFIXES)


def flatten_rosters(items: DataFrame) -> DataFrame:
    """Flatten the rosters from `extract_item_records`, keeping each participant list in a single column."""
    return flatten_records(
        _filter_by_type(items, "roster"), _STATS_PREFIXES, _ROSTER_NAMES
    )


def flatten_assets(items: DataFrame) -> DataFrame:
    """Flatten the assets from `extract_item_records`, stripping the attributes prefix."""
    return flatten_records(_filter_by_type(items, "asset"), ["attributes."])


def flatten_records(
    records: DataFrame,
    prefixes: Sequence[str] = (),
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replace `record` with one column per leaf field, stripping the first matching prefix from each name.

    Leaves with mixed types are cast to string. If two names collide (case-insensitively), the later column keeps its
    full path.
    """
    typed_records, leaves, object_paths = records, {}, []
    for i, (parent, schema) in enumerate(_infer_schemas(records).items()):
        # A single cast reads all of an object's fields, which is far cheaper than a separate lookup per leaf.
        typed_records = typed_records.withColumn(
            f"_object_{i}",
            _variant_at(parent).try_cast(schema).cast(_with_positional_names(schema)),
        )
        for path, value, dtype in _walk_fields(parent, F.col(f"_object_{i}"), schema):
            if isinstance(dtype, StructType):
                object_paths.append(path)
            else:
                leaves[path] = (
                    F.when(~_is_object(value), value.try_cast(TEXT))
                    if dtype == VariantType()
                    else value
                )
    leaves |= dict.fromkeys(
        _find_nullable_objects(records, object_paths), F.lit(None).cast(TEXT)
    )
    passthrough_columns = records.drop("record").columns
    names = _resolve_column_names(
        list(leaves), passthrough_columns, prefixes, renames or {}
    )
    return typed_records.select(
        *passthrough_columns,
        *(leaves[path].alias(name) for path, name in names.items()),
    )


def _infer_schemas(records: DataFrame) -> dict[KeyPath, StructType]:
    """Infer schemas by path. A field that is an object in only some records gets its own schema in an extra pass."""
    schemas, pending_paths = {}, [()]
    while pending_paths:
        objects = (
            F.when(_is_object(_variant_at(path)), _variant_at(path))
            for path in pending_paths
        )
        path_ddls = zip(
            pending_paths,
            records.select(*map(F.schema_of_variant_agg, objects)).first(),
        )
        inferred = {
            path: _to_read_type(_parse_variant_schema(ddl))
            for path, ddl in path_ddls
            if ddl.startswith("OBJECT")
        }
        schemas |= inferred
        pending_paths = [
            path
            for parent, schema in inferred.items()
            for path in _find_variant_paths(parent, schema)
        ]
    return schemas


def _find_variant_paths(path: KeyPath, dtype: DataType) -> Iterator[KeyPath]:
    if isinstance(dtype, VariantType):
        yield path
    elif isinstance(dtype, StructType):
        for field in dtype:
            yield from _find_variant_paths((*path, field.name), field.dataType)


def _find_nullable_objects(
    records: DataFrame, object_paths: list[KeyPath]
) -> list[KeyPath]:
    """Return the object paths that are JSON null in any record. These nulls are leaves that schema merging hides."""
    if not object_paths:
        return []
    null_flags = records.select(
        *(F.bool_or(F.is_variant_null(_variant_at(path))) for path in object_paths)
    ).first()
    return [path for path, has_null in zip(object_paths, null_flags) if has_null]


def _variant_at(path: KeyPath) -> Column:
    """Return the variant at `path` in `record`. Casts support any character in a key, unlike path expressions."""
    return reduce(
        lambda value, key: value.try_cast(StructType().add(key, VariantType()))[key],
        path,
        F.col("record"),
    )


def _parse_body_field(key: str, type_name: str) -> Column:
    return F.from_json("body", f"{key} {type_name}")[key]


def _is_object(value: Column) -> Column:
    return value.try_cast("struct<_:variant>").isNotNull()


def _filter_by_type(items: DataFrame, *item_types: str) -> DataFrame:
    return items.filter(
        F.try_variant_get("record", "$.type", "string").isin(*item_types)
    )


def _parse_variant_schema(ddl: str) -> DataType:
    """Parse `schema_of_variant_agg` output into a DataType, replacing OBJECT with STRUCT outside quoted keys."""
    return DataType.fromDDL(
        re.sub(r"(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", ddl)
    )


def _to_read_type(dtype: DataType) -> DataType:
    """Return the type to read a value as. Mixed types stay variants; arrays Parquet cannot store become strings."""
    if isinstance(dtype, StructType):
        return StructType(
            [StructField(field.name, _to_read_type(field.dataType)) for field in dtype]
        )
    return dtype if isinstance(dtype, VariantType) else _to_parquet_type(dtype) or TEXT


def _to_parquet_type(dtype: DataType) -> DataType | None:
    """Return a Parquet-compatible type, or None if the value can only be stored losslessly as a JSON string."""
    if isinstance(dtype, ArrayType):
        element_type = _to_parquet_type(dtype.elementType)
        return None if element_type is None else ArrayType(element_type)
    if isinstance(dtype, StructType):
        fields = {field.name: _to_parquet_type(field.dataType) for field in dtype}
        if (
            not fields
            or None in fields.values()
            or len({name.lower() for name in fields}) < len(fields)
        ):
            return None
        return StructType(
            [StructField(name, field_type) for name, field_type in fields.items()]
        )
    return {DecimalType: DOUBLE, NullType: TEXT, VariantType: None}.get(
        type(dtype), dtype
    )


def _with_positional_names(dtype: DataType) -> DataType:
    """Rename struct fields by position, since Spark cannot distinguish keys that differ only in case."""
    if not isinstance(dtype, StructType):
        return dtype
    return StructType(
        [
            StructField(f"_{i}", _with_positional_names(field.dataType))
            for i, field in enumerate(dtype)
        ]
    )


def _walk_fields(
    parent: KeyPath, value: Column, schema: StructType
) -> Iterator[tuple[KeyPath, Column, DataType]]:
    """Recursively yield the path, column and type of each field in a struct renamed by `_with_positional_names`."""
    for i, field in enumerate(schema):
        node = (*parent, field.name), value[f"_{i}"], field.dataType
        yield node
        if isinstance(field.dataType, StructType):
            yield from _walk_fields(*node)


def _resolve_column_names(
    paths: list[KeyPath],
    reserved: Sequence[str],
    prefixes: Sequence[str],
    renames: Mapping[str, str],
) -> dict[KeyPath, str]:
    def find_prefix(path: KeyPath) -> str:
        return next(
            (prefix for prefix in prefixes if ".".join(path).startswith(prefix)), ""
        )

    names = {}
    used_names = {name.lower() for name in reserved}
    for path in sorted(
        paths, key=lambda path: ["", *prefixes].index(find_prefix(path))
    ):
        full_name = ".".join(path)
        name = renames.get(full_name, full_name.removeprefix(find_prefix(path)))
        if name.lower() in used_names:
            name = full_name
        while not name or name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        names[path] = name
    return names
