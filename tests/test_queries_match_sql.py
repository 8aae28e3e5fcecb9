"""Tests that every query with a SQL definition returns the same columns, types and rows as that SQL."""

import pytest

from matchlake.queries import named_queries
from matchlake.sql_definitions import sql_for
from tests.spoiling import write_corrupted_snapshot
from tests.support import assert_matches_sql, data_folder, prefetch_query_results

QUERIES_WITH_SQL = {
    name: query for name, query in named_queries().items() if sql_for(query)
}


@pytest.fixture(scope="module")
def spoiled_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spoiled")
    write_corrupted_snapshot(data_folder("sf0.01"), folder)
    return str(folder)


@pytest.fixture(scope="module")
def sample_results(request, spark):
    return prefetch_query_results(
        request, spark, QUERIES_WITH_SQL, data_folder("sf0.01")
    )


@pytest.fixture(scope="module")
def spoiled_results(request, spark, spoiled_folder):
    return prefetch_query_results(request, spark, QUERIES_WITH_SQL, spoiled_folder)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_snapshot(sample_results, name):
    assert_matches_sql(
        sample_results[name].result(),
        data_folder("sf0.01"),
        sql_for(QUERIES_WITH_SQL[name]),
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_corrupted_snapshot(spoiled_results, spoiled_folder, name):
    assert_matches_sql(
        spoiled_results[name].result(), spoiled_folder, sql_for(QUERIES_WITH_SQL[name])
    )
