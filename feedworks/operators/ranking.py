"""Running totals, row numbers and pagination for groups of any size.

A window function sorts a whole group in one task. These operators first range-partition the rows by group and
sort order, so a large group spans many tasks. Each partition ("slice") is scanned independently and then
combined with the aggregate of the group's preceding partitions, as in a parallel prefix scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedworks.operators.joins import null_safe_join
from feedworks.workspace import checkpoint

ALL_ROWS = -1
MAX_TOP_ROWS = 100_000

SortOrder = Sequence[Column | str]


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    weight: Column,
    slices: int | None = None,
) -> DataFrame:
    """Add ``before``, the sum of ``weight`` over the group's preceding rows, and ``total``, the group's overall sum."""
    scanned_df = _prefix_scan(df, keys, order_by, weight, F.sum, slices)
    return scanned_df.select(
        *df.columns,
        F.expr("coalesce(_carried, 0) + coalesce(_preceding, 0)").alias("before"),
        F.coalesce("_spanning_total", "_slice_total").alias("total"),
    )


def with_previous_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    value: Column,
    slices: int | None = None,
) -> DataFrame:
    """Add ``previous_max``, the maximum ``value`` over the group's preceding rows (null for the first row)."""
    scanned_df = _prefix_scan(df, keys, order_by, value, F.max, slices)
    return scanned_df.select(
        *df.columns, F.greatest("_carried", "_preceding").alias("previous_max")
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    output_col: str,
    size: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Add a 1-based bigint row number per group. ``size`` names an optional column for the group's row count."""
    counted_df = with_running_total(df, keys, order_by, F.lit(1), slices)
    size_cols = [F.col("total").alias(size)] if size else []
    return counted_df.select(
        *df.columns, F.expr("before + 1").alias(output_col), *size_cols
    )


def asc_nulls_last_order(columns: Sequence[str]) -> list[Column]:
    """Return the sort order used in all reports: ascending, nulls last."""
    return [F.asc_nulls_last(name) for name in columns]


def paginate(
    df: DataFrame, columns: Sequence[str], offset: int = 0, limit: int = ALL_ROWS
) -> DataFrame:
    """Order by ``columns``, skip ``offset`` rows and return ``limit`` rows, or all remaining rows if it is -1.

    ``position`` is the global row number. Early pages use a top-k query to avoid a full sort.
    """
    if offset < 0 or limit < ALL_ROWS:
        raise ValueError("offset must not be negative, and limit not below -1")
    order_by = asc_nulls_last_order(columns)
    if limit != ALL_ROWS and offset + limit <= MAX_TOP_ROWS:
        position = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
        numbered_df = (
            df.orderBy(*order_by).limit(offset + limit).withColumn("position", position)
        )
    else:
        numbered_df = with_row_number(df, [], order_by, "position")
        if limit != ALL_ROWS:
            numbered_df = numbered_df.filter(F.col("position") <= offset + limit)
    return numbered_df.filter(F.col("position") > offset).select(
        "position", *df.columns
    )


def _prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    value: Column,
    agg_func: Callable[[str], Column],
    slices: int | None,
) -> DataFrame:
    # Range boundaries are resampled on every evaluation. Checkpoint so both branches below see the same partitioning.
    partitioned_df = df.repartitionByRange(
        *([slices] if slices else []), *keys, *order_by
    )
    sliced_df = checkpoint(
        partitioned_df.withColumn("_slice", F.spark_partition_id())
    ).withColumn("_value", value)

    def with_preceding_frame(window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    # Only a partition's first and last group can span partitions, so this has at most two rows per partition.
    group_window = Window.partitionBy(*keys)
    carryover_df = (
        sliced_df.groupBy("_slice", *keys)
        .agg(agg_func("_value").alias("_value"))
        .select(
            "_slice",
            *keys,
            agg_func("_value")
            .over(with_preceding_frame(group_window.orderBy("_slice")))
            .alias("_carried"),
            agg_func("_value").over(group_window).alias("_spanning_total"),
            F.count("*").over(group_window).alias("_slices"),
        )
        .filter("_slices > 1")
    )
    slice_window = Window.partitionBy("_slice", *keys).orderBy(*order_by)
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    scanned_df = sliced_df.repartitionById(
        max(sliced_df.rdd.getNumPartitions(), 1), "_slice"
    ).withColumns(
        {
            "_preceding": agg_func("_value").over(with_preceding_frame(slice_window)),
            "_slice_total": agg_func("_value").over(full_slice_window),
        }
    )
    return null_safe_join(
        scanned_df, F.broadcast(carryover_df), ["_slice", *keys], "left"
    )
