"""Tests for database extracts and exports against SQLite and embedded Derby (JDBC). Neither needs a server."""

import sqlite3
from contextlib import closing
from datetime import date
from decimal import Decimal
from math import inf, nan

import pyarrow as pa
import pytest

from feedworks.frames import create_local_df
from feedworks.schemas import TableSpec
from feedworks.sinks.database import export_table
from feedworks.sources import sqlite
from feedworks.sources.database import JdbcDatabase
from feedworks.sources.sqlite import SqliteDatabase
from tests.support.compare import assert_rows

CALLS = TableSpec.declare(
    "calls",
    {
        "caller": "varchar(6) not null",
        "day": "date",
        "seconds": "integer",
        "cost": "float",
    },
)

# Synthetic calls: a duplicate row, leading zeros, accents, an empty string, nulls and an integer beyond double precision.
ROWS = [
    ("007", date(2021, 3, 1), 5, 0.5),
    ("007", date(2021, 3, 1), 5, 0.5),
    (" Đặng", date(1990, 12, 31), 2**53 + 1, -1e300),
    ("", None, None, None),
    ("1e3", date(2261, 1, 1), -40, 2.0),
]


@pytest.fixture(params=["sqlite", "jdbc"])
def database(request, tmp_path):
    if request.param == "sqlite":
        return SqliteDatabase(
            f"{tmp_path}/calls 100%.sqlite", connections=3, batch_size=2
        )
    properties = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    return JdbcDatabase(
        f"jdbc:derby:{tmp_path}/calls;create=true",
        properties,
        connections=3,
        batch_size=2,
    )


def export(spark, database, rows, *mode):
    return export_table(create_local_df(spark, rows, CALLS.ddl), CALLS, database, *mode)


def test_rows_round_trip_regardless_of_read_partitioning(spark, database):
    export(spark, database, ROWS)
    for split_by in (None, '"seconds"', '"day"'):
        assert_rows(database.read_table(spark, "calls", split_by=split_by), ROWS)
    partitioned_df = database.read_table(
        spark, "calls", ["cost", "caller"], split_by='"seconds"'
    )
    assert partitioned_df.rdd.getNumPartitions() == 3
    assert_rows(partitioned_df, [(row[3], row[0]) for row in ROWS])
    query_df = database.read_query(
        spark,
        'select "caller", "seconds" from calls where "cost" > 0',
        split_by='"seconds"',
    )
    assert_rows(query_df, [("007", 5), ("007", 5), ("1e3", -40)])


def test_export_appends_by_default_and_supports_replace(spark, database):
    export(spark, database, ROWS)
    export(spark, database, ROWS[:1])
    assert_rows(database.read_table(spark, "calls"), ROWS + ROWS[:1])
    export(spark, database, [], "replace")
    assert_rows(database.read_table(spark, "calls", split_by='"seconds"'), [])
    assert [name.lower() for name in database.table_names(spark)] == ["calls"]
    with pytest.raises(ValueError, match="unknown mode"):
        export(spark, database, ROWS, "merge")


def test_export_rejects_invalid_rows_and_nulls_non_finite_numbers(spark, database):
    cost_by_caller = {"too long": 1.0, None: 1.0, "a": nan, "b": -inf}
    rejected_df = export(
        spark,
        database,
        [(caller, None, 1, cost) for caller, cost in cost_by_caller.items()],
    )
    assert_rows(
        rejected_df.select("reason", "actual_length"),
        [("too_long", 8), ("missing_value", None)],
    )
    assert_rows(
        database.read_table(spark, "calls", ["caller", "cost"]),
        [("a", None), ("b", None)],
    )


def test_export_deduplicates_rows_staged_by_retried_task(spark, database, monkeypatch):
    original_stage = type(database).stage
    monkeypatch.setattr(
        type(database),
        "stage",
        lambda self, df, table: original_stage(self, df.union(df), table),
    )
    export(spark, database, ROWS)
    assert_rows(database.read_table(spark, "calls"), ROWS)


def test_failed_replace_preserves_existing_rows(spark, database, monkeypatch):
    export(spark, database, ROWS)
    monkeypatch.setattr(
        "feedworks.sinks.database._copy_statement",
        lambda *_: "insert into nowhere values (1)",
    )
    with pytest.raises(Exception, match="(?i)nowhere"):
        export(spark, database, ROWS[:1], "replace")
    assert_rows(database.read_table(spark, "calls"), ROWS)
    assert len(database.table_names(spark)) == 1


def test_read_query_applies_explicit_types_to_computed_columns(spark, database):
    export(spark, database, ROWS)
    query = 'select count(*) as "calls", max("seconds") as "longest", max("seconds") as "roughly" from calls'
    result_df = database.read_query(
        spark, query, types="calls bigint, longest decimal(20, 0), roughly double"
    )
    assert_rows(result_df, [(5, Decimal(2**53 + 1), 2.0**53)])


def test_sqlite_partitioning_cost_is_independent_of_partition_count():
    def measure_cost(num_partitions):
        progress_calls = []
        with closing(sqlite3.connect(":memory:")) as connection:
            connection.execute("create table calls (seconds integer)")
            connection.executemany(
                "insert into calls values (?)", [(i * 37 % 3200,) for i in range(3200)]
            )
            connection.set_progress_handler(lambda: progress_calls.append(1), 100)
            predicates = sqlite._build_partition_predicates(
                connection, "calls", "seconds", num_partitions
            )
            connection.set_progress_handler(None, 0)
            sizes = [
                connection.execute(
                    f"select count(*) from calls where {pred}"
                ).fetchone()[0]
                for pred in predicates
            ]
        assert sizes == num_partitions * [3200 // num_partitions]
        return len(progress_calls)

    assert measure_cost(32) < 1.2 * measure_cost(4)


def test_sqlite_insert_does_not_hold_write_lock_while_encoding_rows(
    tmp_path, monkeypatch
):
    path = f"{tmp_path}/calls.sqlite"
    costs = [Decimal("0.5"), None, Decimal("0.5"), Decimal("7.5"), Decimal("9.5")]
    with closing(sqlite3.connect(path, timeout=0, autocommit=True)) as other_connection:
        other_connection.execute("create table calls (cost double)")

        def probe_lock_and_encode(cost):
            other_connection.executescript("begin immediate; rollback")
            return float(cost)

        monkeypatch.setitem(
            sqlite3.adapters, (Decimal, sqlite3.PrepareProtocol), probe_lock_and_encode
        )
        sqlite._insert(
            path, "calls", "cost double", 2, iter([pa.record_batch({"cost": costs})])
        )
        assert [
            cost for (cost,) in other_connection.execute("select cost from calls")
        ] == costs
