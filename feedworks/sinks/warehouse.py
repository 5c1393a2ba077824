"""Create, read and write tables in a Spark catalog database."""

from __future__ import annotations

import dataclasses
import secrets
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks import filesystem
from feedworks.claims import LEASE_SECONDS, Claim, LeaseManager
from feedworks.frames import create_local_df
from feedworks.schemas import Field, TableSpec, validate_identifier
from feedworks.workspace import new_scratch_path

_CATALOG_LISTING_SCHEMA = "table_name string, column_name string, position int, data_type string, max_length int, required boolean"
# A job commit publishes all committed task output under this attempt ID. The default ID is constant, so a commit
# would also publish output left behind by a crashed writer.
_ATTEMPT_OPTION = "mapreduce.job.application.attempt.id"


def isolated_write_options() -> dict[str, str]:
    """Return options that prevent a write from committing output left in the directory by an interrupted write."""
    return {_ATTEMPT_OPTION: str(secrets.randbits(31))}


class Warehouse:
    """External Parquet tables in one catalog ``database``, stored under ``location``.

    No method deletes files. An overwrite writes a new version directory and then points the table or partition at it,
    so a failed job leaves the previous data readable. :meth:`superseded_folders` lists the directories that the
    storage owner can clean up.

    Each table supports one writer at a time, so concurrent runs must hold the write lock (:meth:`turn`) while writing.
    A crashed run blocks the others for at most ``lease_seconds``.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str,
        lease_seconds: float = LEASE_SECONDS,
    ):
        self.spark = spark
        self.database = validate_identifier(database)
        self.location = filesystem.qualified(spark, location)
        self._lease_seconds = lease_seconds
        self._turns = self.claims("turns")
        self._present_turn: Claim | None = None
        self._next_turn = 0
        self._up_to_date: set[str] = set()
        spark.sql(
            f"create database if not exists {self.database} location {_quote_sql_literal(self.location)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch directory."""
        path = new_scratch_path(spark, label)
        return cls(spark, path.rpartition("/")[2], path)

    def claims(self, kind: str) -> LeaseManager:
        """Return a manager for the leases of the given ``kind``, which are shared by all runs on this location."""
        return LeaseManager(
            self.spark,
            f"{self.location}/_claims/{validate_identifier(kind)}",
            self._lease_seconds,
        )

    @contextmanager
    def turn(self, *tables: TableSpec) -> Iterator[Claim]:
        """Wait for the exclusive write lock and hold it for the duration of the block. The lock is not reentrant.

        Inside the block, ``tables`` exist and reflect all writes by previous lock holders, even those using another
        catalog. A run whose lease may have expired fails instead of writing.
        """
        with self._turns.take(["tables"], wait=True) as lease:
            if lease.number != self._next_turn:
                self._up_to_date.clear()
            for spec in tables:
                if spec.name not in self._up_to_date:
                    (self._attach if self.exists(spec.name) else self.create)(spec)
                    self._up_to_date.add(spec.name)
            self._present_turn = lease
            try:
                yield lease
            finally:
                self._present_turn = None
            self._next_turn = lease.number + 1

    def qualified(self, name: str) -> str:
        """Return the table name qualified with the database name."""
        return f"{self.database}.{validate_identifier(name)}"

    def exists(self, name: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def create(self, spec: TableSpec) -> None:
        """Create the table if it does not exist, re-registering any files written under a previous catalog."""
        if self.exists(spec.name):
            return
        table_path = f"{self.location}/{spec.name}"
        had_files = filesystem.exists(self.spark, table_path) or self._versions(spec)
        self._declare(spec, table_path)
        if had_files:
            self._attach(spec)

    def create_view(self, name: str, query: str) -> None:
        """Create or replace a view, accessible through :meth:`read` and SQL. ``name`` must not be used by a table."""
        self.spark.sql(f"create or replace view {self.qualified(name)} as {query}")

    def set_limits(self, spec: TableSpec) -> None:
        """Update an existing table's column length limits to match ``spec``, without rewriting any files."""
        current_limits = {
            field.name: field.max_length for field in self.fields(spec.name)
        }
        for field in spec.fields:
            if current_limits.get(field.name, field.max_length) != field.max_length:
                alter_clause = (
                    f"alter column {field.name} comment '{field.declaration}'"
                )
                self.spark.sql(
                    f"alter table {self.qualified(spec.name)} {alter_clause}"
                )

    def drop(self, name: str) -> None:
        """Drop the table from the catalog if it exists. Its data files are kept."""
        self.spark.sql(f"drop table if exists {self.qualified(name)}")

    def read(self, name: str) -> DataFrame:
        """Return the table as a DataFrame."""
        return self.spark.table(self.qualified(name))

    def append(self, spec: TableSpec, rows: DataFrame) -> None:
        """Append ``rows``, matching columns by name. Creates the table first if needed."""
        self.create(spec)
        self._insert(spec, rows)
        self.spark.catalog.refreshTable(self.qualified(spec.name))

    def replace(
        self, spec: TableSpec, rows: DataFrame, partitions: Iterable[str] = ()
    ) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself.

        For a partitioned table this is a dynamic partition overwrite: only partitions that receive rows are replaced,
        plus those listed in ``partitions``, which end up empty if they receive none.
        """
        self.create(spec)
        latest_version = max(
            (int(path.rpartition("/")[2]) for path in self._versions(spec)), default=-1
        )
        version_path = f"{self.location}/{spec.name}.versions/{latest_version + 1:09d}"
        staging_spec = dataclasses.replace(
            spec, name=f"{spec.name}_staging_{uuid.uuid4().hex}"
        )
        self._declare(staging_spec, version_path)
        try:
            for value in partitions:
                filesystem.make_directory(
                    self.spark, f"{version_path}/{spec.partition_by}={value}"
                )
            self._insert(staging_spec, rows)
        finally:
            self.drop(staging_spec.name)
        self._publish(spec, [version_path])

    def superseded_folders(self, spec: TableSpec) -> list[str]:
        """Return the table or partition directories superseded by a newer version, including those with retracted rows.

        Each can be deleted once all queries that started before it was superseded have finished. Versions that are
        still being written are never included.
        """
        superseded_paths, replaced_names = [], set()
        for version_path in [
            *reversed(self._versions(spec)),
            f"{self.location}/{spec.name}",
        ]:
            if spec.partition_by:
                paths_by_name = {
                    name: f"{version_path}/{name}"
                    for name in self._partitions_in(spec, version_path)
                }
            else:
                paths_by_name = (
                    {spec.name: version_path}
                    if filesystem.exists(self.spark, version_path)
                    else {}
                )
            superseded_paths += [
                path for name, path in paths_by_name.items() if name in replaced_names
            ]
            if self._is_finished(version_path):
                replaced_names.update(paths_by_name)
        return sorted(superseded_paths)

    def table_names(self) -> list[str]:
        """Return the sorted names of the tables in the database."""
        tables = self.spark.sql(f"show tables in {self.database}").collect()
        return sorted(row.tableName for row in tables if not row.isTemporary)

    def fields(self, name: str) -> list[Field]:
        """Return the table's fields, with the length limits and required flags stored in the catalog."""
        schema = self.read(name).schema
        return [
            Field.parse(f.name, f.metadata.get("comment", f.dataType.simpleString()))
            for f in schema
        ]

    def describe(self) -> DataFrame:
        """Return one row per column of each table, with the column's definition and the table's ``row_count``."""
        names = self.table_names()
        columns = [
            (
                name,
                field.name,
                position,
                field.data_type,
                field.max_length,
                field.required,
            )
            for name in names
            for position, field in enumerate(self.fields(name), start=1)
        ]
        row_counts_df = reduce(
            DataFrame.union,
            (self.read(name).select(F.lit(name), F.count("*")) for name in names),
            create_local_df(self.spark, [], "table_name string, row_count bigint"),
        )
        return create_local_df(self.spark, columns, _CATALOG_LISTING_SCHEMA).join(
            row_counts_df, "table_name"
        )

    def _declare(self, spec: TableSpec, path: str) -> None:
        # A varchar column would fail the whole write on one oversized value, so store declarations as column comments.
        columns = ", ".join(
            f"{f.name} {f.data_type} comment '{f.declaration}'" for f in spec.fields
        )
        clauses = [
            f"create table {self.qualified(spec.name)} ({columns}) using parquet location {_quote_sql_literal(path)}"
        ]
        if spec.partition_by:
            clauses.append(f"partitioned by ({spec.partition_by})")
        if spec.bucket_by:
            bucket_key = ", ".join(spec.bucket_columns)
            clauses.append(
                f"clustered by ({bucket_key}) sorted by ({bucket_key}) into {spec.buckets} buckets"
            )
        filesystem.make_directory(self.spark, path)
        self.spark.sql(" ".join(clauses))

    def _insert(self, spec: TableSpec, rows: DataFrame) -> None:
        if lease := self._present_turn:
            lease.confirm()
        options = ", ".join(
            f"{_quote_sql_literal(name)} = {_quote_sql_literal(value)}"
            for name, value in isolated_write_options().items()
        )
        insert_sql = f"insert into {self.qualified(spec.name)} with ({options}) select * from {{rows}}"
        # Use the DataFrame's session, because a micro-batch belongs to the streaming query's own session.
        rows.sparkSession.sql(
            insert_sql, rows=rows.selectExpr(*self.read(spec.name).columns)
        )

    def _versions(self, spec: TableSpec) -> list[str]:
        versions_dir = f"{self.location}/{spec.name}.versions"
        return [
            f"{versions_dir}/{name}"
            for name in filesystem.children(self.spark, versions_dir)
            if name.isdecimal()
        ]

    def _is_finished(self, version_path: str) -> bool:
        return filesystem.exists(self.spark, f"{version_path}/_SUCCESS")

    def _partitions_in(self, spec: TableSpec, path: str) -> list[str]:
        return [
            name
            for name in filesystem.children(self.spark, path)
            if name.startswith(f"{spec.partition_by}=")
        ]

    def _attach(self, spec: TableSpec) -> None:
        """Sync the catalog with the table's files in storage, including those written by other processes."""
        if spec.partition_by:
            self.spark.catalog.recoverPartitions(self.qualified(spec.name))
        self._publish(spec, filter(self._is_finished, reversed(self._versions(spec))))
        self.spark.catalog.refreshTable(self.qualified(spec.name))

    def _publish(self, spec: TableSpec, version_paths: Iterable[str]) -> None:
        """Point the table, or each partition, at the latest version containing it. Pass versions newest first."""
        alter_table = f"alter table {self.qualified(spec.name)}"
        published = set()
        for version_path in version_paths:
            if not spec.partition_by:
                self.spark.sql(
                    f"{alter_table} set location {_quote_sql_literal(version_path)}"
                )
                return
            for name in self._partitions_in(spec, version_path):
                if (value := name.partition("=")[2]) not in published:
                    published.add(value)
                    partition_clause = (
                        f"partition ({spec.partition_by} = {_quote_sql_literal(value)})"
                    )
                    quoted_path = _quote_sql_literal(f"{version_path}/{name}")
                    self.spark.sql(
                        f"{alter_table} add if not exists {partition_clause} location {quoted_path}"
                    )
                    self.spark.sql(
                        f"{alter_table} {partition_clause} set location {quoted_path}"
                    )


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
