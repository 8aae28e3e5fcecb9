import json
from datetime import date, datetime, timezone

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import ArrayType, StructType

from matchlake.functions import paths
from matchlake.functions.json_text import (
    explode_json_array,
    is_json_array,
    is_json_object,
    parse_json_fields,
)
from matchlake.functions.times import ingest_date_of, parse_iso_time, utc_date
from matchlake.functions.zones import zone_json
from matchlake.sources.schemas import BOOLEAN, DOUBLE, LONG, TEXT, struct
from tests.support import json_values, numbered, collect_sorted_rows


def evaluate(spark, column, values, data_type="string"):
    return [
        result
        for _, result in collect_sorted_rows(
            numbered(spark, values, f"value {data_type}").select("n", column)
        )
    ]


@given(st.lists(st.none() | st.lists(st.none() | st.text()), min_size=20))
def test_zone_json_matches_json_dumps(spark, zones):
    zones = [
        *zones,
        [
            "a, b",
            'say "hi"',
            "back\\slash",
            "\b\t\n\f\r\x00\x7f",
            "é ザ 🎮",
            "",
            "$1",
            "end\n",
        ],
    ]
    assert evaluate(spark, zone_json("value"), zones, "array<string>") == [
        json.dumps(z) if z else None for z in zones
    ]


def test_parses_iso_8601_timestamps_to_utc(spark):
    ten_am_utc = datetime(2024, 1, 5, 10, tzinfo=timezone.utc)
    valid_cases = {
        "2024-01-05T10:00:00Z": ten_am_utc,
        "2024-01-05T10:00:00": ten_am_utc,
        "2024-01-05 10:00": ten_am_utc,
        "2024-01-05T12:00+02:00": ten_am_utc,
        "2024-01-05T02:00:00.000-0800": ten_am_utc,
        "2024-01-05T10:00:00.1234569Z": ten_am_utc.replace(microsecond=123456),
        "20240105T100000Z": ten_am_utc,
        "20240105T1130+0130": ten_am_utc,
        "2024-01-05T10": ten_am_utc,
        "2024-01-05T10:00:00,5Z": ten_am_utc.replace(microsecond=500_000),
        "20240105": ten_am_utc.replace(hour=0),
        "2024-01-05": ten_am_utc.replace(hour=0),
    }
    invalid_cases = [
        None,
        "",
        "pending",
        "2024",
        "10:30",
        "now",
        "2024-02-30",
        "2024-13-41T27:00:00.000Z",
        "2024-01-05\n",
    ]
    parsed = evaluate(spark, parse_iso_time("value"), [*valid_cases, *invalid_cases])
    assert parsed == [*valid_cases.values(), *[None] * len(invalid_cases)]


def test_dates_are_derived_in_utc(spark):
    timestamps = [
        "2024-01-05T23:59:59Z",
        "2024-01-06T01:00:00+02:00",
        "1969-12-31T23:59:59.5Z",
    ]
    expected_dates = [date(2024, 1, 5), date(2024, 1, 5), date(1969, 12, 31)]
    assert (
        evaluate(spark, utc_date(parse_iso_time("value")), timestamps) == expected_dates
    )
    assert (
        ingest_date_of(datetime.fromisoformat("2024-02-01T01:00:00+02:00"))
        == "2024-01-31"
    )


def test_json_validation_accepts_only_well_formed_objects_and_arrays(spark):
    # All inputs after the first four are intentionally invalid.
    objects = ["{}", ' {"a": [1, {"a": 1, "a": 2}]}\n']
    arrays = ["[]", '[1, "a", null, {}]']
    invalid_inputs = [None, "", "null", '""', "1", '{"a": 1', '{"a": 1} x', "{},{}"]
    invalid_inputs += ["[1],[2]", "[1]]", "[1,]", "[NaN]", "{'a': 1}"]
    inputs = objects + arrays + invalid_inputs
    assert evaluate(spark, is_json_object("value"), inputs) == [
        text in objects for text in inputs
    ]
    assert evaluate(spark, is_json_array("value"), inputs) == [
        text in arrays for text in inputs
    ]


def test_explode_json_array_preserves_order_and_distinguishes_strings_from_objects(
    spark,
):
    log = json.dumps([{"name": "[clan] ~x", "~": '"{'}, '{"a": 1}', None, [1, "~"], 7])
    assert collect_sorted_rows(
        explode_json_array(
            numbered(spark, [log, "[]", '[{"cut', None], "body string"), "body"
        )
    ) == [
        (0, 0, True, '{"name":"[clan] ~x","~":"\\"{"}'),
        (0, 1, False, '{"a": 1}'),
        (0, 2, False, "null"),
        (0, 3, False, '[1,"~"]'),
        (0, 4, False, "7"),
        (2, -1, False, '[{"cut'),
        (3, -1, False, None),
    ]


def conform_to_type(value, data_type):
    if isinstance(data_type, StructType):
        return (
            {f.name: conform_to_type(value.get(f.name), f.dataType) for f in data_type}
            if isinstance(value, dict)
            else None
        )
    if isinstance(data_type, ArrayType):
        return (
            [conform_to_type(element, data_type.elementType) for element in value]
            if isinstance(value, list)
            else None
        )
    if data_type == TEXT and type(value) in (int, float, bool):
        return json.dumps(value)
    compatible_types = {
        TEXT: (str,),
        LONG: (int,),
        DOUBLE: (int, float),
        BOOLEAN: (bool,),
    }[data_type]
    return value if type(value) in compatible_types else None


@given(
    st.lists(
        st.dictionaries(st.sampled_from("abcdeA"), json_values("abcA")), min_size=40
    )
)
def test_type_mismatch_nulls_only_affected_value(spark, objects):
    nested_schema = struct(a=TEXT, b=LONG, c=BOOLEAN)
    schema = struct(
        a=TEXT, b=DOUBLE, c=nested_schema, d=ArrayType(nested_schema), e=ArrayType(TEXT)
    )
    objects = [
        *objects,
        {
            "a": "[x]",
            "b": [1],
            "c": {"a": {}, "b": "1", "c": True},
            "d": [1, {"a": "{"}, '{"b": 2}'],
        },
    ]
    parsed_df = parse_json_fields(
        numbered(spark, map(json.dumps, objects), "body string"), "body", schema
    )
    assert collect_sorted_rows(parsed_df) == [
        (n, *conform_to_type(value, schema).values()) for n, value in enumerate(objects)
    ]


def test_path_segment_prevents_path_traversal(spark):
    keys = ["007", "a-B_c", "", "..", "a/b", "a ", "é", "x" * 300, "a\n"]
    segments = evaluate(spark, paths.path_segment("value"), keys)
    assert segments == [paths.path_segment_of(key) for key in keys]
    assert segments[:2] == keys[:2] and len(set(segments)) == len(keys)
    assert all(segment[0] == "~" and segment[1:].isalnum() for segment in segments[2:])


def test_silver_paths_match_in_spark_and_python_and_round_trip(spark):
    path_keys = [
        ("2024-02-01", "007", "game_state"),
        ("2024-02-02", "_a", "player_positions"),
    ]
    paths_df = spark.createDataFrame(
        path_keys, ["ingest_date", "match_id", "dataset"]
    ).select(paths.silver_path().alias("path"))
    assert collect_sorted_rows(paths_df) == [
        (paths.silver_path_of(*keys),) for keys in path_keys
    ]
    assert (
        paths_df.first().path
        == "silver/silver_match_flow/2024-02-01/matches/007/game_state.parquet"
    )
    parsed_df = paths_df.withColumns(paths.parse_silver_path("path"))
    assert (
        collect_sorted_rows(parsed_df, "ingest_date", "match_id", "dataset")
        == path_keys
    )
