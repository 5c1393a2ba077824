"""Helpers for creating, unioning, materializing and repartitioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedworks.workspace import checkpoint

MAX_BROADCAST_ROWS = 100_000

# Spark divides a small file into one split per core, but each Parquet row group is read by a single task. A scan
# needs more splits per core than this to be sure of using every core.
_SPLITS_PER_CORE = 2


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small local DataFrame via Arrow, so Spark knows its size and scans it without Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def rows_if_few(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> list[Row] | None:
    """Collect all rows if there are at most ``max_rows``; otherwise return ``None``."""
    rows = df.take(max_rows + 1)
    return rows if len(rows) <= max_rows else None


def materialize(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize ``df`` as a local DataFrame if it has at most ``max_rows`` rows, otherwise as a checkpoint."""
    rows = rows_if_few(df, max_rows)
    return (
        checkpoint(df)
        if rows is None
        else create_local_df(df.sparkSession, rows, df.schema)
    )


def broadcast_or_checkpoint(
    agg_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a per-group aggregate for joining back to its source rows.

    Up to ``max_rows`` rows are broadcast. A larger aggregate is checkpointed and uses a shuffle join, where
    adaptive query execution splits skewed partitions. Both paths truncate the lineage.
    """
    rows = rows_if_few(agg_df, max_rows)
    if rows is None:
        return checkpoint(agg_df)
    return F.broadcast(create_local_df(agg_df.sparkSession, rows, agg_df.schema))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small scan across all cores, by ``keys`` or by row position, before expensive per-row work.

    A large table already has enough splits and is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= _SPLITS_PER_CORE * num_cores:
        return df
    return df.repartition(num_cores, *(keys or [F.monotonically_increasing_id()]))


def coalesce_for_sketch(df: DataFrame) -> DataFrame:
    """Coalesce the partitions of a very large table, without a shuffle, before a sketch aggregation.

    A single reducer merges a group's partial sketches, one per task, so a million small splits would overload it.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(_SPLITS_PER_CORE * max(num_cores, get_shuffle_partitions(df)))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns while preventing predicate pushdown.

    Spark would push a plain filter below the projection and evaluate those columns for both the filter and the output.
    """
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")
