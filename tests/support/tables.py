"""Helpers for reading and writing test data directories without Spark."""

import os
from collections import defaultdict, namedtuple
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from feedworks.sources.tables import TABLE_SCHEMAS


def get_sample_dir(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@cache
def read_rows(data_dir, name):
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    row_type = namedtuple(name, table.column_names)
    return [row_type(**values) for values in table.to_pylist()]


def write_data_dir(folder, **tables):
    """Write the given tables (lists of dicts) to a data directory, copying the rest from the smallest sample."""
    for name in TABLE_SCHEMAS:
        table = pq.read_table(f"{get_sample_dir('sf0.001')}/{name}.parquet")
        if name in tables:
            table = pa.Table.from_pylist(tables[name], table.schema)
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir`` and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups
