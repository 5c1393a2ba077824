"""SQLite source and sink. Spark ships no JDBC driver for SQLite, so tasks open the database file directly."""

from __future__ import annotations

import sqlite3
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from functools import partial
from itertools import batched, pairwise
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from feedworks import filesystem
from feedworks.frames import create_local_df
from feedworks.sources.database import BATCH_SIZE, DEFAULT_CONNECTIONS, Database
from feedworks.workspace import new_scratch_path

# SQLite accepts any type name. The first matching substring determines the Arrow type; the default is string.
_ARROW_TYPES = {
    "int": pa.int64(),
    "timestamp": pa.timestamp("us"),
    "datetime": pa.timestamp("us"),
    "date": pa.date32(),
    "bool": pa.bool_(),
    "blob": pa.binary(),
    "binary": pa.binary(),
    **dict.fromkeys(["real", "float", "double", "numeric", "decimal"], pa.float64()),
}

# SQLite allows one writer at a time, so other tasks must wait for the lock.
_LOCK_TIMEOUT_SECONDS = 3600


@dataclass(frozen=True)
class SqliteDatabase(Database):
    """A SQLite database file. ``path`` must be mounted on every executor."""

    path: str = field(repr=False)
    connections: int = DEFAULT_CONNECTIONS
    batch_size: int = BATCH_SIZE

    @classmethod
    def scratch(cls, spark: SparkSession) -> SqliteDatabase:
        """Create an empty database in the session's shared folder."""
        folder = filesystem.qualified(spark, new_scratch_path(spark, "database"))
        if not folder.startswith("file:"):
            raise ValueError(
                "SQLite needs a shared folder that is mounted as a file system; use a JdbcDatabase"
            )
        filesystem.make_directory(spark, folder)
        return cls(f"{folder.removeprefix('file:')}/tables.sqlite")

    def read_table(
        self,
        spark: SparkSession,
        table: str,
        columns: Sequence[str] | None = None,
        split_by: str | None = None,
    ) -> DataFrame:
        return self._read(
            spark,
            table,
            ", ".join(f'"{name}"' for name in columns) if columns else "*",
            split_by,
        )

    def read_query(
        self,
        spark: SparkSession,
        query: str,
        split_by: str | None = None,
        types: str = "",
    ) -> DataFrame:
        return self._read(spark, f"({query})", "*", split_by, types)

    def _read(
        self,
        spark: SparkSession,
        table: str,
        projection: str,
        split_by: str | None,
        types: str = "",
    ) -> DataFrame:
        overrides = (
            {
                column.name: column
                for column in to_arrow_schema(StructType.fromDDL(types))
            }
            if types
            else {}
        )
        with _transaction(self.path, "ro") as connection:
            inferred_schema = _infer_result_schema(
                connection, f"select {projection} from {table}"
            )
            predicates = (
                _build_partition_predicates(
                    connection, table, split_by, self.connections
                )
                if split_by
                else ["true"]
            )
        schema = pa.schema(
            overrides.get(column.name, column) for column in inferred_schema
        )
        if untyped_columns := [
            column.name for column in schema if pa.types.is_null(column.type)
        ]:
            raise ValueError(
                f"SQLite declares no type for {', '.join(untyped_columns)}; name it in the types of a query"
            )
        statements_df = create_local_df(
            spark,
            [(f"select {projection} from {table} where {p}",) for p in predicates],
            "sql string",
        )
        fetch = partial(_fetch_batches, self.path, schema, self.batch_size)
        return statements_df.mapInArrow(
            fetch, from_arrow_schema(schema, prefer_timestamp_ntz=True)
        )

    def table_names(self, spark: SparkSession) -> list[str]:
        with _transaction(self.path) as connection:
            return sorted(
                name
                for (name,) in connection.execute(
                    "select name from sqlite_master where type = 'table'"
                )
            )

    def stage(self, df: DataFrame, table: str) -> None:
        columns = ", ".join(
            f'"{name}" {data_type.replace("string", "text")}'
            for name, data_type in df.dtypes
        )
        self.execute(df.sparkSession, [f"create table {table} ({columns})"])
        insert = partial(_insert, self.path, table, columns, self.batch_size)
        df.coalesce(self.connections).mapInArrow(insert, "done boolean").write.format(
            "noop"
        ).mode("append").save()

    def execute(self, spark: SparkSession, statements: Iterable[str]) -> None:
        with _transaction(self.path) as connection:
            for statement in statements:
                connection.execute(statement)


def _connect(path: str, mode: str = "rwc") -> sqlite3.Connection:
    return sqlite3.connect(
        f"file:{quote(path)}?mode={mode}", timeout=_LOCK_TIMEOUT_SECONDS, uri=True
    )


@contextmanager
def _transaction(path: str, mode: str = "rwc") -> Iterator[sqlite3.Connection]:
    with closing(_connect(path, mode)) as connection, connection:
        connection.execute("begin" if mode == "ro" else "begin immediate")
        yield connection


def _infer_result_schema(connection: sqlite3.Connection, query: str) -> pa.Schema:
    connection.execute(f"create temporary view described as {query}")
    columns = connection.execute(
        "select name, lower(type) from pragma_table_info('described')"
    ).fetchall()
    connection.execute("drop view described")
    return pa.schema(
        (name, _to_arrow_type(sqlite_type) if sqlite_type else pa.null())
        for name, sqlite_type in columns
    )


def _to_arrow_type(sqlite_type: str) -> pa.DataType:
    return next(
        (
            arrow_type
            for substring, arrow_type in _ARROW_TYPES.items()
            if substring in sqlite_type
        ),
        pa.string(),
    )


def _build_partition_predicates(
    connection: sqlite3.Connection, table: str, column: str, num_partitions: int
) -> list[str]:
    """Build disjoint range predicates covering all rows. They compare ``column`` directly so an index can be used."""
    (non_null_count,) = connection.execute(
        f"select count({column}) from {table}"
    ).fetchone()
    bound_ranks = ", ".join(
        map(
            str,
            {non_null_count * i // num_partitions for i in range(num_partitions)} - {0},
        )
    )
    # Find all bounds with one merge sort. An OFFSET query per bound would rebuild a B-tree of the column each time.
    ranked = f"""select {column} as _value, row_number() over (order by {column}) - 1 as _place
                 from {table} where {column} is not null"""
    cursor = connection.execute(
        f"select quote(_value) from ({ranked}) where _place in ({bound_ranks}) order by _place"
    )
    bounds = [bound for (bound,) in cursor]
    if not bounds:
        return ["true"]
    inner_predicates = (
        f"{column} >= {start} and {column} < {end}" for start, end in pairwise(bounds)
    )
    return [
        f"{column} < {bounds[0]} or {column} is null",
        *inner_predicates,
        f"{column} >= {bounds[-1]}",
    ]


def _to_arrow_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
    if pa.types.is_float64(data_type):
        with suppress(pa.ArrowInvalid, pa.ArrowTypeError):
            return pa.array(values, data_type)
    # A numeric column can mix integers of any size with floats, so cast via strings.
    if pa.types.is_floating(data_type) or pa.types.is_decimal(data_type):
        values = [None if value is None else str(value) for value in values]
    return pa.array(values).cast(data_type)


def _fetch_batches(
    path: str, schema: pa.Schema, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for statement in (sql for batch in batches for sql in batch["sql"].to_pylist()):
        with _transaction(path, "ro") as connection:
            cursor = connection.execute(statement)
            while rows := cursor.fetchmany(size):
                yield pa.record_batch(
                    list(map(_to_arrow_array, zip(*rows), schema.types)), schema=schema
                )


def _to_python_values(column: pa.Array) -> list:
    """Convert a column to a list via NumPy, which is faster than Arrow. Numeric nulls become NaN, which SQLite stores as null."""
    if pa.types.is_integer(column.type) and column.null_count:
        # NumPy would cast to float to represent nulls as NaN, losing precision for large integers.
        return column.to_pylist()
    array = column.cast(pa.string()) if pa.types.is_temporal(column.type) else column
    return array.to_numpy(zero_copy_only=False).tolist()


def _insert(
    path: str, table: str, columns: str, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Insert batches via a per-task temporary table, so tasks encode in parallel and lock the file only for the copy."""
    with closing(_connect(path)) as connection:
        connection.execute("pragma temp_store = memory")
        connection.execute(f"create temporary table _batch ({columns})")
        for batch in batches:
            statement = (
                f"insert into _batch values ({', '.join('?' * batch.num_columns)})"
            )
            for rows in batched(zip(*map(_to_python_values, batch.columns)), size):
                with connection:
                    connection.execute("delete from _batch")
                    connection.executemany(statement, rows)
                with connection:
                    connection.execute("begin immediate")
                    connection.execute(f"insert into {table} select * from _batch")
    return iter(())
