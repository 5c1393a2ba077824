"""Helpers for comparing query results as multisets of rows, ignoring row order."""

import math
from collections.abc import Mapping

from tests.support.tables import run_sql


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def assert_rows(df, expected):
    """Assert that ``df`` has the ``expected`` rows, given as tuples or as mappings projected onto its columns."""
    columns = df.columns
    _assert_rows_equal(
        collect_rows(df),
        [
            tuple(row[name] for name in columns) if isinstance(row, Mapping) else row
            for row in expected
        ],
    )


def assert_matches_sql(df, data_dir, sql):
    """Assert that ``df`` has the same column names, types and rows as the result of the SQL query."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    _assert_rows_equal(
        *(
            [tuple(row.values()) for row in table.to_pylist()]
            for table in (actual, expected)
        )
    )


def get_final_plan(df):
    """Execute ``df`` and return its final physical plan, omitting the initial plan that AQE also prints."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def count_shuffled_rows(df):
    """Execute ``df`` and return the number of shuffle records written, excluding shuffles upstream of a checkpoint."""

    def count_records_written(node):
        name, children = node.nodeName(), node.children()
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        child_plans = (
            [node.plan()]
            if name.endswith("QueryStage")
            else map(children.apply, range(children.size()))
        )
        return node_records + sum(map(count_records_written, child_plans))

    df.collect()
    return count_records_written(df._jdf.queryExecution().executedPlan().executedPlan())


def _assert_rows_equal(actual, expected):
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        ), f"\n{actual_row}\n!=\n{expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row):
    return [
        f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _same(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return (
            math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-15)
            or math.isnan(found)
            and math.isnan(wanted)
        )
    return found == wanted
