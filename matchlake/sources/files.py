"""Readers for directories of JSON files written by collectors and legacy tools. Missing paths raise an error."""

from fnmatch import fnmatchcase
from itertools import count, takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchlake.errors import MissingSourceError
from matchlake.functions.json_text import explode_json_array, parse_json_fields
from matchlake.sources.schemas import GAME
from matchlake.storage.folders import Folder


def read_json_files(
    spark: SparkSession, path: str, pattern: str = "*.json"
) -> DataFrame:
    """Read each matching file at or under `path` into a row of `path`, `written_at` and `body`.

    Empty files and hidden paths are included. A pattern containing a slash is matched against the full relative path;
    any other pattern is matched against file names at any depth.
    """
    folder = _require_folder(spark, path)
    if folder.is_file():
        parent, _, name = folder.uri.rpartition("/")
        folder, names = Folder(spark, parent), [name]
    else:
        names = folder.glob(pattern) if "/" in pattern else _search(folder, pattern)
    files = folder.load(spark.read.format("binaryFile"), names)
    files = files.selectExpr(
        "path", "unix_millis(modificationTime) AS millis", "content"
    )
    # Spark's readers skip empty files and names starting with '_' or '.'. These are rare, so read them on the driver.
    scanned = set(files.select("path").toArrow()["path"].to_pylist())
    if skipped := [
        name
        for name in names
        if f"{folder.uri}/{name}" not in scanned and folder.is_file(name)
    ]:
        rows = [
            (f"{folder.uri}/{name}", folder.written_at(name), folder.read_bytes(name))
            for name in skipped
        ]
        files = files.union(
            spark.createDataFrame(
                pa.table(list(map(pa.array, zip(*rows))), files.columns)
            )
        )
    return files.selectExpr(
        "path", "timestamp_millis(millis) AS written_at", "string(content) AS body"
    )


def read_manifest_files(
    spark: SparkSession, path: str, pattern: str = "*.json", numbered: bool = False
) -> DataFrame:
    """Read manifest files into the `manifest_files` schema.

    Load order (`file_id`) follows modification time, or the numeric file name (e.g. `17.json`) if `numbered` is set.
    """
    file_id = parse_file_number() if numbered else _generate_file_id()
    return read_json_files(spark, path, pattern).select(
        file_id.alias("file_id"), "written_at", "body"
    )


def read_sample_files(spark: SparkSession, path: str, shard: str) -> DataFrame:
    """Read a shard's saved match lists into the `sample_responses` schema."""
    return read_json_files(spark, path).select(
        _generate_file_id().alias("sample_id"),
        F.lit(shard).alias("shard"),
        F.col("written_at").alias("fetched_at"),
        F.lit(200).alias("status"),
        "body",
    )


def read_game_records(
    spark: SparkSession, path: str, file_format: str = "json"
) -> DataFrame:
    """Read game records with the `GAME` schema from Parquet or from saved responses containing JSON arrays.

    A malformed response raises an error. For Parquet, schema columns missing from the source are omitted.
    """
    if file_format == "json":
        responses = read_json_files(spark, path).select("path", "body")
        guard = F.when(
            F.col("position") < 0,
            F.raise_error(F.concat("path", F.lit(" is not a complete JSON list"))),
        )
        records = explode_json_array(responses, "body").filter(
            guard.otherwise(F.col("is_object"))
        )
        return parse_json_fields(records.select("text"), "text", GAME)
    _require_folder(spark, path)
    source_columns = spark.read.parquet(path).columns
    return spark.read.schema(
        StructType([field for field in GAME if field.name in source_columns])
    ).parquet(path)


def parse_file_number() -> Column:
    """Parse the file name in the `path` column as an integer, raising an error for non-integer names."""
    number = F.regexp_extract("path", r"/(-?\d+)\.\w+$", 1).try_cast("bigint")
    return F.coalesce(
        number, F.raise_error(F.concat("path", F.lit(" is not named by a number")))
    )


def _generate_file_id() -> Column:
    """Generate an ID ordered by modification time, using a path hash to break ties within a millisecond."""
    return F.shiftleft(F.unix_millis("written_at"), 20) + F.pmod(
        F.xxhash64("path"), 1 << 20
    )


def _search(folder: Folder, pattern: str) -> list[str]:
    """Recursively list the files whose names match `pattern`."""
    levels = takewhile(bool, (folder.glob("*/" * depth + "*") for depth in count()))
    names = [name for level in levels for name in level]
    parents = {name.rpartition("/")[0] for name in names}
    return [
        name
        for name in names
        if name not in parents and fnmatchcase(name.rpartition("/")[2], pattern)
    ]


def _require_folder(spark: SparkSession, path: str) -> Folder:
    if not (folder := Folder(spark, path)).exists():
        raise MissingSourceError(f"No file or folder at {path}")
    return folder
