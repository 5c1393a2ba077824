"""Check that each query with a DuckDB reference statement returns the same columns, types and rows."""

from importlib import import_module

import pytest

from tests.support.compare import assert_matches_sql

TOPICS = (
    "deliveries",
    "history",
    "logs",
    "matching",
    "quality",
    "standardization",
    "statistics",
    "storage",
)


def get_queries_with_sql():
    for topic in TOPICS:
        query_module = import_module(f"feedworks.plans.{topic}")
        sql_module = import_module(f"feedworks.plans.{topic}_sql")
        for name, query in vars(query_module).items():
            if (
                not name.startswith("_")
                and callable(query)
                and hasattr(sql_module, name.upper())
            ):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.mark.parametrize(("query", "statement"), list(get_queries_with_sql()))
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)
