"""Test that each query with a DuckDB reference returns the same columns, types and rows."""

import importlib

import pytest

from moodmill.plans import named_queries
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    name: getattr(statements, name.upper())
    for name, query in named_queries().items()
    if hasattr(
        statements := importlib.import_module(f"{query.__module__}_sql"), name.upper()
    )
}


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(result_of, data_dir, name):
    assert_matches_sql(result_of(name), SQL_BY_QUERY[name], data_dir)
