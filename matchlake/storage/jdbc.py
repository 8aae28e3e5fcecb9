"""A warehouse backed by a relational database, such as PostgreSQL."""

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from matchlake.errors import MissingSourceError, RowCountError
from matchlake.session import run_concurrently
from matchlake.storage.warehouse import Change, Partitions

_STAGING_ATTEMPTS = 3

# Match ids are mostly hexadecimal, so these bounds split a read into sixteen partitions of similar size.
_MATCH_ID_BOUNDS = "123456789abcdef"


@dataclass(frozen=True)
class _StagingTables:
    """The staging tables for one change: the rows to insert and the keys of the rows to delete."""

    rows_table: str
    keys_table: str
    row_count: int


@dataclass(frozen=True)
class JdbcWarehouse:
    """A warehouse that stores its tables in one database schema.

    Spark commits a JDBC write per task, so executors only load staging tables. A single database transaction then
    creates missing tables, deletes superseded rows and inserts the staged rows, across all target tables.
    `properties` holds the user, the password and any other connection settings.
    """

    spark: SparkSession
    url: str = field(repr=False)
    schema: str = "silver"
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_size: int = 10_000
    connections_per_table: int = 4

    def exists(self, table: str) -> bool:
        """Return whether the table exists in the schema."""
        return bool(self._column_types(table))

    def read(self, table: str, partitions: Partitions = None) -> DataFrame:
        """Read the full table, in parallel by `match_id` range if it has that column. `partitions` is ignored."""
        column_types = self._column_types(table)
        if not column_types:
            raise MissingSourceError(f"No table {table} in schema {self.schema}")
        predicates = _match_id_predicates() if "match_id" in column_types else None
        return self.spark.read.jdbc(
            self.url,
            self._name(table),
            predicates=predicates,
            properties=dict(self.properties),
        )

    def publish(self, changes: Mapping[str, Change]) -> dict[str, int]:
        """Apply all changes in one transaction. Staging tables are dropped on both success and failure."""
        self._create_schema()
        staging_tables: list[str] = []
        try:
            jobs = {
                table: partial(self._stage, change, staging_tables)
                for table, change in changes.items()
            }
            staged = run_concurrently(self.spark, jobs)
            self._run(
                [
                    sql
                    for table in changes
                    for sql in self._statements(table, changes[table], staged[table])
                ]
            )
        finally:
            self._run(
                [
                    f"DROP TABLE {self._name(table)}"
                    for table in staging_tables
                    if self.exists(table)
                ]
            )
        return {
            table: staged_change.row_count for table, staged_change in staged.items()
        }

    def _create_schema(self) -> None:
        with self._connect() as connection:
            if (self.schema,) not in _fetch_rows(
                connection.getMetaData().getSchemas(), "TABLE_SCHEM"
            ):
                connection.createStatement().execute(
                    f"CREATE SCHEMA {_quote_identifier(self.schema)}"
                )

    def _stage(self, change: Change, staging_tables: list[str]) -> _StagingTables:
        rows_table, row_count = self._fill(change.rows, change.keys, staging_tables)
        if change.withdrawn is None:
            return _StagingTables(rows_table, rows_table, row_count)
        keys_table, _ = self._fill(change.withdrawn, change.keys, staging_tables)
        return _StagingTables(rows_table, keys_table, row_count)

    def _fill(
        self, rows: DataFrame, keys: Iterable[str], staging_tables: list[str]
    ) -> tuple[str, int]:
        """Load a new staging table. If a task retry inserted duplicate rows, retry with a fresh table."""
        options = {**self.properties, "batchsize": str(self.batch_size)}
        # Some databases can neither compare nor index text of unbounded length.
        if string_keys := [
            name
            for name, dtype in rows.dtypes
            if dtype == "string" and name in {*keys, "match_id"}
        ]:
            options["createTableColumnTypes"] = ", ".join(
                f"{name} VARCHAR(1024)" for name in string_keys
            )
        for _ in range(_STAGING_ATTEMPTS):
            table = f"staging_{uuid.uuid4().hex}"
            metrics = Observation()
            staging_tables.append(table)
            observed_df = rows.repartition(self.connections_per_table).observe(
                metrics, F.count("*").alias("rows")
            )
            observed_df.write.jdbc(self.url, self._name(table), properties=options)
            if self._count(table) == metrics.get["rows"]:
                return table, metrics.get["rows"]
        raise RowCountError(
            f"Staging did not yield the {metrics.get['rows']} rows that were sent"
        )

    def _statements(
        self, table: str, change: Change, staged: _StagingTables
    ) -> Iterator[str]:
        target = self._name(table)
        source = self._name(staged.rows_table)
        types = self._column_types(table)
        keys = [_quote_identifier(key) for key in change.keys]
        if not types:
            yield f"CREATE TABLE {target} AS SELECT * FROM {source} WITH NO DATA"
            if primary_key := [_quote_identifier(key) for key in change.primary_key]:
                yield from (
                    f"ALTER TABLE {target} ALTER COLUMN {key} SET NOT NULL"
                    for key in primary_key
                )
                yield f"ALTER TABLE {target} ADD PRIMARY KEY ({', '.join(primary_key)})"
            if keys and keys != primary_key:
                yield f"CREATE INDEX {_quote_identifier(table + '_keys')} ON {target} ({', '.join(keys)})"
        elif change.whole_table:
            yield f"DELETE FROM {target}"
        elif keys:
            yield from self._deletions(target, staged.keys_table, keys)
        # Inserting text into an existing JSON column requires an explicit cast.
        values = (
            (
                f"CAST({_quote_identifier(name)} AS {types[name]})"
                if types.get(name) in ("json", "jsonb")
                else _quote_identifier(name)
            )
            for name in change.rows.columns
        )
        columns = ", ".join(map(_quote_identifier, change.rows.columns))
        yield f"INSERT INTO {target} ({columns}) SELECT {', '.join(values)} FROM {source}"

    def _deletions(
        self, target: str, keys_table: str, keys: list[str]
    ) -> Iterator[str]:
        conditions = [" AND ".join(f"t.{key} = k.{key}" for key in keys)]
        # Null-safe equality rules out index and hash joins, so use it only when there are null keys.
        if self._count(keys_table, " OR ".join(f"{key} IS NULL" for key in keys)):
            conditions.append(
                " AND ".join(
                    f"(t.{k} = k.{k} OR t.{k} IS NULL AND k.{k} IS NULL)" for k in keys
                )
            )
        for condition in conditions:
            yield f"DELETE FROM {target} t WHERE EXISTS (SELECT 1 FROM {self._name(keys_table)} k WHERE {condition})"

    def _column_types(self, table: str) -> dict[str, str]:
        """Return each column's database type name, or an empty dict if the table does not exist."""
        with self._connect() as connection:
            result_set = connection.getMetaData().getColumns(
                None, self.schema, table, None
            )
            columns = _fetch_rows(result_set, "TABLE_NAME", "COLUMN_NAME", "TYPE_NAME")
        return {
            name: type_name.lower()
            for table_name, name, type_name in columns
            if table_name == table
        }

    def _count(self, table: str, condition: str = "1 = 1") -> int:
        with self._connect() as connection:
            query = f"SELECT COUNT(*) FROM {self._name(table)} WHERE {condition}"
            [(count,)] = _fetch_rows(
                connection.createStatement().executeQuery(query), 1
            )
        return int(count)

    def _run(self, statements: list[str]) -> None:
        with self._connect() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    @contextmanager
    def _connect(self) -> Iterator[JavaObject]:
        """Yield a connection in a transaction that commits on success and rolls back on error."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _name(self, table: str) -> str:
        return f"{_quote_identifier(self.schema)}.{_quote_identifier(table)}"


def _quote_identifier(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'


def _fetch_rows(result_set: JavaObject, *columns: str | int) -> list[tuple[str, ...]]:
    """Fetch the given columns of a small JDBC result set as strings."""
    rows = []
    while result_set.next():
        rows.append(tuple(result_set.getString(column) for column in columns))
    return rows


def _match_id_predicates() -> list[str]:
    key = _quote_identifier("match_id")
    first = _MATCH_ID_BOUNDS[0]
    last = _MATCH_ID_BOUNDS[-1]
    range_predicates = [
        f"{key} >= '{low}' AND {key} < '{high}'"
        for low, high in pairwise(_MATCH_ID_BOUNDS)
    ]
    return [
        f"{key} IS NULL OR {key} < '{first}'",
        *range_predicates,
        f"{key} >= '{last}'",
    ]
