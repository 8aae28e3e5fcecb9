"""Check that corpus queries expressible in SQL return the same columns and rows as their SQL definitions."""

import duckdb
import pytest

from matchlake.llm import queries
from matchlake.llm.corpus import TABLE_SCHEMAS
from matchlake.sql_definitions import sql_for
from tests.llm.support import rows_match
from tests.support import data_folder


@pytest.mark.parametrize("query", [queries.line_dedup, queries.benchmark_contamination])
def test_query_matches_sql_on_sample_tables(spark, query):
    data_dir = data_folder("sf0.01")
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    expected = connection.sql(sql_for(query))
    result = query(spark, data_dir)
    assert result.columns == expected.columns
    assert rows_match(result, expected.fetchall())
