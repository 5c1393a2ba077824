"""Tables bucketed by a key of one or more columns, the Spark equivalent of an index on that key.

Rows are bucketed and sorted by the key, so a lookup reads one bucket and tables written together can be aggregated
and joined without a shuffle. The few hot keys would skew their buckets, so they are stored in a separate partition
that is written and read by many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.operators.joins import build_hot_key_condition
from feedworks.schemas import TableSpec
from feedworks.sinks.warehouse import Warehouse

ROWS_PER_BUCKET = 5_000_000
_BUCKET_COUNTS = [2**power for power in range(3, 17)]


def choose_bucket_count(row_count: int) -> int:
    """Return a power-of-two bucket count that keeps each bucket to a few hundred megabytes."""
    return next(
        (count for count in _BUCKET_COUNTS if count * ROWS_PER_BUCKET >= row_count),
        _BUCKET_COUNTS[-1],
    )


def write_bucketed_tables(
    warehouse: Warehouse,
    tables: Mapping[TableSpec, DataFrame],
    key_columns: Sequence[str],
    buckets: int,
) -> None:
    """Overwrite ``tables``, using the same bucketing and the same set of hot keys for all of them."""
    is_hot = reduce(
        or_,
        (build_hot_key_condition(df, key_columns, buckets) for df in tables.values()),
    )
    for spec, df in tables.items():
        bucketed_spec = spec.extended(
            {"hot_key": "boolean"},
            partition_by="hot_key",
            bucket_by=tuple(key_columns),
            buckets=buckets,
        )
        # Bucket IDs come from the key hash, so each bucket of non-hot keys goes to one task and produces one file.
        row_hash = F.when(
            F.col("hot_key"), F.hash(F.spark_partition_id(), *df.columns)
        ).otherwise(F.hash(*key_columns))
        routed_df = df.withColumn("hot_key", is_hot).withColumn(
            "_route", F.pmod(row_hash, F.lit(buckets))
        )
        warehouse.replace(
            bucketed_spec,
            routed_df.repartitionById(buckets, "_route"),
            partitions=["false", "true"],
        )


def aggregate_by_key(
    bucketed_df: DataFrame, group_columns: Sequence[str], hot: bool, *agg_exprs: Column
) -> DataFrame:
    """Aggregate either the hot or the non-hot keys of a table written by :func:`write_bucketed_tables`.

    ``group_columns`` holds the bucket key and any additional grouping columns. Non-hot keys are aggregated within
    their bucket. Hot keys are grouped by derived copies of the columns, which makes Spark ignore the bucketing, split
    the files across many tasks and merge partial aggregates.
    """
    df = bucketed_df.filter(F.col("hot_key") == hot)
    if hot:
        df = df.withColumns(
            {name: F.when(F.col("hot_key"), F.col(name)) for name in group_columns}
        )
    return df.groupBy(*group_columns).agg(*agg_exprs)
