"""Tests for parsing samples, match documents, logs and manifests, including edge cases in the API responses."""

import json
from collections import Counter

import pandas as pd
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchlake.operators import documents as docs
from matchlake.operators import flatten, logs, manifests, samples, shapes
from matchlake.plans.queries import flatten_telemetry
from tests.support import (
    START_TIME,
    create_responses_df,
    ask,
    make_asset,
    data_folder,
    documents,
    json_values,
    numbered,
    collect_sorted_rows,
    sample,
    table,
)


def test_samples_preserve_order_and_duplicates_and_skip_invalid_responses(spark):
    truncated_json = json.dumps(sample("x", "y"))[:-4]
    responses = [
        ("steam", 200, sample("b", "", None, "b")),
        ("steam", 500, sample("x")),
        ("steam", 200, truncated_json),
    ]
    responses += [("console", 200, sample("a", "b")), ("console", 200, sample())]
    responses_df = create_responses_df(spark, "sample_responses", responses)
    expected = [
        (0, 0, "b"),
        (0, 1, ""),
        (0, 2, None),
        (0, 3, "b"),
        (3, 0, "a"),
        (3, 1, "b"),
    ]
    assert (
        collect_sorted_rows(
            samples.extract_match_ids(responses_df), "sample_id", "position", "match_id"
        )
        == expected
    )
    assert collect_sorted_rows(
        samples.get_first_matches(responses_df, 1), "match_id"
    ) == [("a",), ("b",)]
    assert collect_sorted_rows(
        samples.get_distinct_matches(responses_df), "match_id", "shard"
    ) == [("a", "console"), ("b", "steam")]


def test_keeps_latest_valid_document_per_match(spark):
    responses = [
        ("m", 200, '{"v": 1}'),
        ("m", 200, '{"v": 2}'),
        ("m", 200, '{"v"'),
        ("m", 404, "{}"),
        ("n", 200, "[]"),
    ]
    assert collect_sorted_rows(
        docs.get_latest_documents(
            create_responses_df(spark, "match_responses", responses)
        )
    ) == [("m", '{"v": 2}')]


def test_manifests_use_first_telemetry_item_of_any_type(spark):
    documents_df = documents(
        spark,
        two={
            "data": {"attributes": {"mapName": "isle"}},
            "included": [make_asset("r", "replay"), make_asset("1"), make_asset("2")],
        },
        first_lacks_url={
            "included": [
                {"attributes": {"name": "telemetry", "url": "wrong case"}},
                make_asset("2"),
            ]
        },
        other_type={"included": [{**make_asset("1"), "type": "note"}, make_asset("2")]},
        empty_url={"included": [make_asset("")]},
        bare={},
        absent=None,
    )
    manifests_df = manifests.build_manifests(documents_df)
    assert collect_sorted_rows(
        manifests_df, "match_id", "outcome", "telemetry_url"
    ) == [
        ("absent", "no_document", None),
        ("bare", "no_url", None),
        ("empty_url", "no_url", ""),
        ("first_lacks_url", "no_url", None),
        ("other_type", "written", "1"),
        ("two", "written", "1"),
    ]
    raw_manifest = manifests_df.where("match_id = 'two'").first().raw_manifest
    assert json.loads(raw_manifest) == {
        "match_id": "two",
        "telemetry_url": "1",
        "map_name": "isle",
        "game_mode": None,
    }
    assert collect_sorted_rows(
        docs.count_items(documents_df).where("match_id IN ('bare', 'other_type')")
    ) == [
        ("bare", 0, 0, 0, None),
        ("other_type", 0, 0, 1, "2"),
    ]


def test_manifest_validation_reports_first_failed_rule(spark):
    expected_reasons = {
        '{\n "match_id": " ", "telemetry_url": "u", "extra": [1]\n}': None,
        '{"match_id": 7, "telemetry_url": true}': None,
        '{"match_id": "", "telemetry_url": ""}': "no_match_id",
        '{"Match_ID": "m", "telemetry_url": "u"}': "no_match_id",
        '{"match_id": ["m"], "telemetry_url": "u"}': "no_match_id",
        '{"match_id": "m", "telemetry_url": null}': "no_telemetry_url",
        '[{"match_id": "m", "telemetry_url": "u"}]': "unreadable",
        '{"match_id": "m", "telemetry_url": "u"': "unreadable",
        None: "unreadable",
    }
    files_df = table(
        spark,
        "manifest_files",
        ({"file_id": n, "body": body} for n, body in enumerate(expected_reasons)),
    )
    validated_df = manifests.validate_manifests(files_df)
    assert (
        dict(collect_sorted_rows(validated_df, "body", "reject_reason"))
        == expected_reasons
    )
    assert (
        collect_sorted_rows(
            validated_df.where("reject_reason = 'unreadable'"), "match_id"
        )
        == [(None,)] * 3
    )


def test_item_positions_are_preserved_despite_malformed_elements(spark):
    participant = {
        "type": "participant",
        "id": "p",
        "attributes": {"name": "no", "stats": {"name": "Ann", "kills": "2"}},
    }
    relationships = {
        "team": {"data": {"id": "t"}},
        "participants": {"data": [{"id": "p"}, {}]},
    }
    refs = [{"type": "participant", "id": "p"}, {"type": "roster"}, {"id": "p"}]
    included = [
        3,
        participant,
        None,
        {"type": "roster", "relationships": relationships},
        participant,
    ]
    documents_df = documents(
        spark,
        m={"data": {"relationships": {"assets": {"data": refs}}}, "included": included},
        empty={},
    )
    assert collect_sorted_rows(
        docs.extract_participants(documents_df), "position", "name", "kills"
    ) == [(1, "Ann", None), (4, "Ann", None)]
    assert collect_sorted_rows(docs.extract_appearances(documents_df), "position") == [
        (1,)
    ]
    assert collect_sorted_rows(
        docs.extract_rosters(documents_df), "position", "team_data", "participants_data"
    ) == [(3, None, ["p", None])]
    assert collect_sorted_rows(
        docs.extract_asset_refs(documents_df), "position", "resolved"
    ) == [(0, True), (1, False), (2, False)]
    assert collect_sorted_rows(
        docs.matches(documents_df), "match_id", "relationships_assets_data"
    ) == [("m", ["p", None, "p"])]


def test_log_parsing_separates_valid_events_from_errors(spark):
    log = json.dumps(
        [{"_T": "A", "damage": "x", "attackId": 2}, "junk", {"_t": "B", "damage": 1}]
    )
    files_df = numbered(spark, [log, "[]", log[:-1], None], "body string")
    parsed_rows = collect_sorted_rows(
        logs.parse_log_events(files_df), "n", "event_seq", "_T", "damage", "attackId"
    )
    assert parsed_rows == [(0, 0, "A", None, 2), (0, 2, None, 1.0, None)]
    error_rows = collect_sorted_rows(
        logs.find_log_errors(files_df), "n", "event_seq", "problem", "problem_text"
    )
    assert error_rows == [
        (0, 1, "bad_event", "junk"),
        (2, -1, "bad_file", log[:-1]),
        (3, -1, "bad_file", None),
    ]


def flatten_and_collect(spark, tmp_path, records, *flatten_args):
    parsed_df = numbered(spark, records, "text string").select(
        "n", F.from_json("text", "variant").alias("record")
    )
    flatten.flatten_records(
        flatten.materialize_records(parsed_df), *flatten_args
    ).write.parquet(str(tmp_path / "flat"))
    return (
        spark.read.parquet(str(tmp_path / "flat"))
        .orderBy("n")
        .drop("n")
        .toArrow()
        .to_pylist()
    )


def test_flatten_matches_pandas_json_normalize(spark, tmp_path):
    records = [
        {
            "id": 1,
            "a": {"b": {"c": 1.5}, "empty": {}},
            "list": [{"x": 1}, {"x": 2}],
            "sometimes": "text",
            "none": None,
        },
        {
            "id": 2,
            "a": {"b": {"c": 2, "new": True}},
            "list": [],
            "sometimes": {"deep": {"er": 3}},
        },
        {"id": 3, "a b`'\".": "odd key"},
    ]
    normalized_pdf = pd.json_normalize(records).astype(object)
    expected = normalized_pdf.where(normalized_pdf.notna(), None).to_dict("records")
    assert flatten_and_collect(spark, tmp_path, map(json.dumps, records)) == expected


def test_flatten_telemetry_non_null_counts_match_pandas(spark):
    folder = data_folder("sf0.01")
    raw_events = ask(
        folder,
        "SELECT element FROM logged_events JOIN stored_manifests USING (telemetry_url)",
    )
    expected = (
        pd.json_normalize([json.loads(text) for (text,) in raw_events], sep="__")
        .count()
        .to_dict()
    )
    flat_table = (
        flatten_telemetry(spark, folder).drop("match_id", "event_seq").toArrow()
    )
    assert {
        name: len(flat_table) - flat_table[name].null_count
        for name in flat_table.column_names
    } == expected


def test_flatten_handles_name_collisions_and_mixed_type_arrays(spark, tmp_path):
    record = """{"n": 5, "k": 1, "k": 2, "mixed": [1, "a", {}], "unknown": [], "é": 1,
                 "attributes": {"name": "outer", "URL": "upper", "url": "lower", "stats": {"name": "inner"}}}"""
    assert flatten_and_collect(
        spark, tmp_path, [record], ["attributes.stats.", "attributes."]
    ) == [
        {
            "n_": 5,
            "k": 2,
            "mixed": '[1,"a",{}]',
            "unknown": [],
            "é": 1,
            "name": "inner",
            "attributes.name": "outer",
            "URL": "upper",
            "attributes.url": "lower",
        }
    ]


def test_flattened_tables_contain_only_fields_of_their_item_type(spark):
    roster = {
        "type": "roster",
        "attributes": {"stats": {"rank": 1}},
        "relationships": {"team": {"data": None}},
    }
    participant = {
        "type": "participant",
        "attributes": {"stats": {"swimDistance": 2.5}},
    }
    match = {"attributes": {"tags": {}, "season": {"number": 3}}}
    documents_df = documents(
        spark,
        m={"data": match, "included": [roster, participant, make_asset("u")]},
        odd={"included": {}},
    )
    matches_df = flatten.extract_match_records(documents_df)
    items_df = flatten.extract_item_records(documents_df, *docs.ITEM_TYPES)
    assert flatten.flatten_records(matches_df).columns == [
        "match_id",
        "attributes.season.number",
    ]
    assert set(flatten.flatten_rosters(items_df).columns) == {
        "match_id",
        "position",
        "type",
        "rank",
        "team_data",
    }
    assert set(flatten.flatten_participants(items_df).columns) == {
        "match_id",
        "position",
        "type",
        "swimDistance",
    }
    assert set(flatten.flatten_assets(items_df).columns) == {
        "match_id",
        "position",
        "type",
        "name",
        "URL",
    }
    assert (
        flatten.flatten_assets(
            flatten.extract_item_records(documents(spark, m={}), "asset")
        ).count()
        == 0
    )


def test_flatten_keeps_all_events_despite_non_objects_and_duplicate_keys(spark):
    log = '[{"a": 1, "a": 2}, "{\\"a\\": 9}", null, [{"a": 9}], 7, {}, {"a": 3}]'
    flat_df = flatten.flatten_records(
        flatten.extract_event_records(documents(spark, m=log))
    )
    assert collect_sorted_rows(flat_df) == [("m", 0, 2), ("m", 5, None), ("m", 6, 3)]


def walk_json_nodes(value, path="$"):
    yield path, type(value).__name__
    if isinstance(value, dict):
        for key, child in value.items():
            yield from walk_json_nodes(child, f"{path}.{key}")
    elif isinstance(value, list) and value:
        yield from walk_json_nodes(value[0], f"{path}[0]")


@given(st.lists(json_values(["a", "A", "a.b", "b", ""]), min_size=30))
def test_json_structure_lists_every_node(spark, values):
    values = [*values, {"a": {"b": 1}, "a.b": 2}]
    structure_df = shapes.describe_json_structure(
        numbered(spark, map(json.dumps, values), "body string")
    )
    assert collect_sorted_rows(structure_df) == sorted(
        (n, *node) for n, value in enumerate(values) for node in walk_json_nodes(value)
    )


def test_json_structure_infers_numeric_types_from_literals(spark):
    bodies = [
        '{"a": 1.0, "b": 1e2, "c": 123456789012345678901234567890, "d": 1, "d": "x"}',
        "[NaN]",
        '{"a"',
        None,
    ]
    assert collect_sorted_rows(
        shapes.describe_json_structure(numbered(spark, bodies, "body string")),
        "path",
        "type",
    ) == [
        ("$", "dict"),
        ("$.a", "float"),
        ("$.b", "float"),
        ("$.c", "int"),
        ("$.d", "str"),
    ]


def test_json_structure_handles_large_integers_and_deep_nesting(spark):
    nested_json = '{"k": [' * 10_000 + '"]"' + "]}" * 10_000
    # The last three bodies are intentionally malformed.
    bodies = [
        f'{{"n": [], "n": {"9" * 5000}}}',
        f"[1.5, {nested_json}]",
        f"[{nested_json},]",
        f"{nested_json}]",
        f"{nested_json}, 1",
    ]
    structure_df = shapes.describe_json_structure(
        numbered(spark, bodies, "body string")
    )
    assert collect_sorted_rows(structure_df) == [
        (0, "$", "dict"),
        (0, "$.n", "int"),
        (1, "$", "list"),
        (1, "$[0]", "float"),
    ]


DICTS_WITH_SPECIAL_KEYS = st.dictionaries(
    st.sampled_from(["a", "b 1", "a.b"]), json_values(["b", '"']), max_size=3
)


@given(st.lists(DICTS_WITH_SPECIAL_KEYS, min_size=30))
def test_schema_drift_counts_events_per_path_and_type(spark, objects):
    log = [
        {**value, "_T": ["A", "B 2", None][n % 3]} for n, value in enumerate(objects)
    ]
    expected_counts = Counter(
        (event["_T"], *node) for event in log for node in set(walk_json_nodes(event))
    )
    responses_df = numbered(
        spark, [json.dumps([*log, 1, [{}], "x"])], "body string"
    ).withColumn("fetched_at", F.lit(START_TIME))
    drift_rows = collect_sorted_rows(
        shapes.detect_schema_drift(responses_df),
        "event_type",
        "path",
        "type",
        "event_count",
    )
    assert {row[:3]: row[3] for row in drift_rows} == expected_counts
