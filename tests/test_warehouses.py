import pytest
from pyspark.sql import functions as F

from matchlake.errors import MissingSourceError
from matchlake.storage.jdbc import JdbcWarehouse
from matchlake.storage.warehouse import Change, ParquetWarehouse
from tests.support import get_file_fingerprints, collect_sorted_rows


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, "match_id string, note string")


def test_publish_applies_each_change_type(any_warehouse, rows):
    assert not any_warehouse.exists("t")
    with pytest.raises(MissingSourceError):
        any_warehouse.read("t")
    delete_keys_df = rows(("Z", ""), ("f1", "")).select("match_id")
    steps = [
        (
            Change.upsert(rows(("007", "a"), ("f1", "b")), "match_id"),
            [("007", "a"), ("f1", "b")],
        ),
        (
            Change.upsert(rows(("007", None), ("Z", "c")), "match_id"),
            [("007", None), ("Z", "c"), ("f1", "b")],
        ),
        (
            Change.append(rows(("Z", "c"))),
            [("007", None), ("Z", "c"), ("Z", "c"), ("f1", "b")],
        ),
        (
            Change.replace(rows(("f1", "d")), delete_keys_df),
            [("007", None), ("f1", "d")],
        ),
        (Change.overwrite(rows(("5", "e"))), [("5", "e")]),
        (Change.upsert(rows(), "match_id"), [("5", "e")]),
    ]
    for change, expected in steps:
        assert any_warehouse.publish({"t": change}) == {"t": change.rows.count()}
        assert collect_sorted_rows(any_warehouse.read("t")) == expected


def test_upsert_key_matching_is_null_safe(spark, any_warehouse):
    for note in ("old", "new"):
        updates_df = spark.createDataFrame(
            [(None, note), (1, note)], "id long, note string"
        )
        any_warehouse.publish({"t": Change.upsert(updates_df, "id")})
    assert collect_sorted_rows(any_warehouse.read("t")) == [(None, "new"), (1, "new")]


def test_staging_failure_leaves_all_tables_unchanged(any_warehouse, rows):
    any_warehouse.publish({"first": Change.append(rows(("m", "old")))})
    failing_df = rows(("m", "new")).withColumn(
        "note", F.raise_error("no").cast("string")
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        any_warehouse.publish(
            {
                "first": Change.overwrite(rows(("m", "new"))),
                "last": Change.append(failing_df),
            }
        )
    assert collect_sorted_rows(any_warehouse.read("first")) == [("m", "old")]
    assert not any_warehouse.exists("last")


def test_database_failure_rolls_back_all_tables(database, rows):
    database.publish(
        {name: Change.append(rows(("m", "old"))) for name in ("first", "last")}
    )
    unknown_column_df = rows(("m", "new")).withColumnRenamed("note", "unknown")
    with pytest.raises(Exception, match="unknown"):
        database.publish(
            {
                "first": Change.overwrite(rows(("m", "new"))),
                "last": Change.overwrite(unknown_column_df),
            }
        )
    assert (
        collect_sorted_rows(database.read("first"))
        == collect_sorted_rows(database.read("last"))
        == [("m", "old")]
    )


def test_duplicates_staged_by_task_retry_are_not_published(database, rows, monkeypatch):
    original_count = JdbcWarehouse._count
    duplicated_tables = []

    def inject_duplicates_once_and_count(self, table, *condition):
        if not duplicated_tables:
            duplicated_tables.append(table)
            self._run(
                [f"INSERT INTO {self._name(table)} SELECT * FROM {self._name(table)}"]
            )
        return original_count(self, table, *condition)

    monkeypatch.setattr(JdbcWarehouse, "_count", inject_duplicates_once_and_count)
    database.publish({"t": Change.append(rows(("m", "a")))})
    assert collect_sorted_rows(database.read("t")) == [("m", "a")]
    assert not database.exists(duplicated_tables[0])


def test_loads_preserve_existing_files_and_reader_snapshots(spark, tmp_path, rows):
    warehouse = ParquetWarehouse(spark, str(tmp_path), max_loads=2)
    warehouse.publish({"t": Change.append(rows(("a", "0"), ("b", "0")))})
    snapshot_df = warehouse.read("t")
    initial_files = get_file_fingerprints(tmp_path)
    for note in "12":
        warehouse.publish({"t": Change.upsert(rows(("a", note)), "match_id")})
    assert collect_sorted_rows(warehouse.read("t")) == [("a", "2"), ("b", "0")]
    assert len(warehouse.read("t").inputFiles()) == 1
    assert collect_sorted_rows(snapshot_df) == [("a", "0"), ("b", "0")]
    assert initial_files.items() <= get_file_fingerprints(tmp_path).items()


def test_partition_scoped_change_does_not_compact_or_read_other_partitions(
    spark, tmp_path, rows
):
    warehouse = ParquetWarehouse(spark, str(tmp_path), max_loads=2)
    warehouse.publish(
        {"t": Change.upsert(rows(("a", "old")), "match_id").within("monday")}
    )
    monday_files = warehouse.read("t").inputFiles()
    for note in "1234567":
        warehouse.publish(
            {"t": Change.upsert(rows(("b", note)), "match_id").within("tuesday")}
        )
    assert collect_sorted_rows(warehouse.read("t")) == [("a", "old"), ("b", "7")]
    assert sorted(warehouse.read("t", "monday").inputFiles()) == sorted(monday_files)
    assert not set(warehouse.read("t", "tuesday").inputFiles()) & set(monday_files)
    assert warehouse.read("t", "sunday").count() == 0


def test_supports_dynamic_partitioning_and_compacts_older_loads_less_often(
    spark, tmp_path, rows
):
    warehouse = ParquetWarehouse(spark, str(tmp_path), max_loads=2)
    partition_expr = F.substring("match_id", 1, 1)
    expected, files_by_step = {}, []
    for step, (upserted_keys, deleted_key) in enumerate(
        [("a1 a2 a3 b1 /1", ""), ("a1", "b1"), ("a4 b2", ""), ("", "a2"), ("a3", "")]
    ):
        keys_df = rows(
            *((key, "") for key in f"{upserted_keys} {deleted_key}".split())
        ).select("match_id")
        updates = dict.fromkeys(upserted_keys.split(), str(step))
        warehouse.publish(
            {
                "t": Change.replace(rows(*updates.items()), keys_df).within(
                    partition_expr
                )
            }
        )
        expected = {
            key: note
            for key, note in (expected | updates).items()
            if key != deleted_key
        }
        assert collect_sorted_rows(warehouse.read("t")) == sorted(expected.items())
        files_by_step.append(set(warehouse.read("t", ["a", "/"]).inputFiles()))
    assert (
        len(files_by_step[0] & files_by_step[4]) == 1
        and files_by_step[2] <= files_by_step[4]
        and not files_by_step[3] <= files_by_step[4]
    )


def test_database_enforces_primary_key(database, rows):
    database.publish(
        {
            "t": Change.upsert(rows(("m", "old")), "match_id").with_primary_key(
                "match_id"
            )
        }
    )
    for key, expected_error in (("m", "duplicate key"), (None, "NULL")):
        with pytest.raises(Exception, match=expected_error):
            database._run(
                [
                    f"INSERT INTO {database._name('t')} VALUES ({repr(key) if key else 'NULL'}, 'new')"
                ]
            )


def test_reader_sees_new_commits_from_other_writers(spark, tmp_path, rows):
    reader = ParquetWarehouse(spark, str(tmp_path))
    for notes in ("a", "bcdef"):
        for note in notes:
            ParquetWarehouse(spark, str(tmp_path)).publish(
                {"t": Change.overwrite(rows(("m", note)))}
            )
        assert collect_sorted_rows(reader.read("t")) == [("m", notes[-1])]


def test_schema_evolution_allows_new_columns_but_type_changes_require_overwrite(
    warehouse, rows
):
    warehouse.publish({"t": Change.append(rows(("a", "old"))).within("monday")})
    warehouse.publish(
        {
            "t": Change.append(rows(("b", "new")).withColumn("size", F.lit(1))).within(
                "tuesday"
            )
        }
    )
    changed_type_df = rows(("c", "")).withColumn("note", F.lit(2))
    with pytest.raises(ValueError, match="note is stored as string, not int"):
        warehouse.publish({"t": Change.append(changed_type_df)})
    assert collect_sorted_rows(warehouse.read("t")) == [
        ("a", "old", None),
        ("b", "new", 1),
    ]
    warehouse.publish({"t": Change.overwrite(changed_type_df)})
    assert collect_sorted_rows(warehouse.read("t")) == [("c", 2)]


def test_concurrent_write_conflict_preserves_first_commit(warehouse, rows):
    def publish_conflicting_change(_):
        warehouse.publish({"t": Change.append(rows(("quick", "")))})

    with pytest.raises(FileExistsError):
        warehouse.publish(
            {"t": Change.append(rows(("slow", "")))}, publish_conflicting_change
        )
    assert collect_sorted_rows(warehouse.read("t")) == [("quick", "")]
