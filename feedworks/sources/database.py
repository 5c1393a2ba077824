"""Parallel reads and writes against a relational database."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONNECTIONS = 8
BATCH_SIZE = 10_000


class Database(Protocol):
    """The database interface used by extracts and exports."""

    def read_table(
        self,
        spark: SparkSession,
        table: str,
        columns: Sequence[str] | None = None,
        split_by: str | None = None,
    ) -> DataFrame:
        """Read the given ``columns`` of a table, or all by default. The projection is pushed down to the database.

        ``split_by`` is a numeric or date partition column, written in the database's SQL dialect, whose range is split
        across the connections. The boundary partitions are open-ended and cover nulls, so each row is read exactly
        once.
        """

    def read_query(
        self,
        spark: SparkSession,
        query: str,
        split_by: str | None = None,
        types: str = "",
    ) -> DataFrame:
        """Run a ``select`` query in the database, partitioned as in :meth:`read_table`.

        ``types``, such as ``total decimal(20, 2), bills bigint``, overrides or supplies the types of some columns.
        """

    def table_names(self, spark: SparkSession) -> list[str]:
        """List the tables in the connection's current schema."""

    def stage(self, df: DataFrame, table: str) -> None:
        """Create ``table`` and insert ``df`` in batches. A retried task may insert duplicate rows."""

    def execute(self, spark: SparkSession, statements: Iterable[str]) -> None:
        """Run statements in one transaction."""


@dataclass(frozen=True)
class JdbcDatabase(Database):
    """A database accessed through JDBC. The connection details never appear in ``repr``, query plans or the ledger.

    ``connections`` is the maximum number of tasks that connect to the database concurrently.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = DEFAULT_CONNECTIONS
    batch_size: int = BATCH_SIZE

    def read_table(
        self,
        spark: SparkSession,
        table: str,
        columns: Sequence[str] | None = None,
        split_by: str | None = None,
    ) -> DataFrame:
        df = self._read(spark, table, **self._splitting(spark, table, split_by))
        return df.select(*columns) if columns else df

    def read_query(
        self,
        spark: SparkSession,
        query: str,
        split_by: str | None = None,
        types: str = "",
    ) -> DataFrame:
        subquery = f"({query}) extracted"
        return self._read(
            spark,
            subquery,
            customSchema=types,
            **self._splitting(spark, subquery, split_by),
        )

    def table_names(self, spark: SparkSession) -> list[str]:
        with self._transaction(spark) as connection:
            result_set = connection.getMetaData().getTables(
                None, connection.getSchema(), "%", None
            )
            names = []
            while result_set.next():
                if result_set.getString("TABLE_TYPE") == "TABLE":
                    names.append(result_set.getString("TABLE_NAME"))
        return sorted(names)

    def stage(self, df: DataFrame, table: str) -> None:
        df.write.format("jdbc").options(
            **self._options(table), numPartitions=self.connections
        ).save()

    def execute(self, spark: SparkSession, statements: Iterable[str]) -> None:
        with self._transaction(spark) as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[Any]:
        if "driver" in self.properties:
            # A JDBC driver supplied with --jars is visible only to Spark's class loader.
            registry = (
                spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry
            )
            registry.register(self.properties["driver"])
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _options(self, table: str) -> dict[str, str]:
        batch_size = str(self.batch_size)
        return {
            **self.properties,
            "url": self.url,
            "dbtable": table,
            "fetchsize": batch_size,
            "batchsize": batch_size,
        }

    def _read(self, spark: SparkSession, table: str, **options: Any) -> DataFrame:
        return (
            spark.read.format("jdbc").options(**self._options(table), **options).load()
        )

    def _splitting(
        self, spark: SparkSession, table: str, column: str | None
    ) -> dict[str, Any]:
        if column is None:
            return {}
        lower_bound, upper_bound = self._read(
            spark, f"(select min({column}) low, max({column}) high from {table}) bounds"
        ).first()
        if lower_bound is None:
            return {}
        return {
            "partitionColumn": column,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
            "numPartitions": self.connections,
        }
