"""Outlier detection and removal using quantile-based fences."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import count
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.frames import union_by_name, broadcast_or_checkpoint
from feedworks.operators.distribution import Distribution
from feedworks.operators.joins import null_safe_join
from feedworks.operators.quantiles import (
    QUARTILES,
    TUKEY_IQR_MULTIPLIER,
    compute_exact_quantiles,
    compute_fences,
    unpivot_measures,
    compute_quantiles_from_ranks,
)
from feedworks.operators.ranking import with_running_total
from feedworks.workspace import materialize_as_parquet


def flag_outliers(
    df: DataFrame,
    columns: Sequence[str],
    lower: float = 0.25,
    upper: float = 0.75,
    widening: float = TUKEY_IQR_MULTIPLIER,
) -> DataFrame:
    """Add ``is_outlier``, true if any of ``columns`` is strictly outside its fences. Null and NaN are never outliers.

    The defaults give Tukey's fences. With ``widening=0``, the two quantiles are used as the fences.
    """
    outlier_conditions = [
        ~F.isnan(name) & ~F.col(name).between(low, high)
        for name, (low, high) in _compute_column_fences(
            df, columns, lower, upper, widening
        ).items()
    ]
    return df.withColumn(
        "is_outlier",
        F.coalesce(reduce(or_, outlier_conditions, F.lit(False)), F.lit(False)),
    )


def drop_outliers(flagged_df: DataFrame) -> DataFrame:
    """Drop the rows flagged by :func:`flag_outliers`, along with the flag column."""
    return flagged_df.filter("not is_outlier").drop("is_outlier")


def compute_outlier_shares(
    flagged_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the count and fraction of rows that :func:`drop_outliers` removes and keeps, overall or per ``keys``."""
    counts = flagged_df.groupBy(*keys).agg(
        F.count("*").alias("row_count"), F.count_if("is_outlier").alias("removed")
    )
    return counts.selectExpr(
        "*",
        "row_count - removed as kept",
        "try_divide(removed, row_count) as removed_share",
        "try_divide(row_count - removed, row_count) as kept_share",
    )


def keep_quantile_band(
    df: DataFrame, column: str, lower: float, upper: float
) -> DataFrame:
    """Keep rows where ``column`` is between two of its quantiles, inclusive. The filter is pushed down to the scan."""
    bounds = _compute_column_fences(df, [column], lower, upper, 0).get(column)
    return df.filter(F.col(column).between(*bounds) if bounds else F.lit(False))


def trim_until_stable(distribution: Distribution) -> DataFrame:
    """Remove each group's outliers and recompute its fences until none remain. Return one row per group and iteration.

    Trimming only removes values from the ends of a sorted range, so they are ranked once. Each group's state is a rank
    interval of ``total`` values beginning at ``start``, and an iteration shuffles only a few rows per group.
    """
    keys = distribution.keys
    ranked = materialize_as_parquet(
        with_running_total(distribution.table, keys, ["value"], F.col("weight"))
    )

    def get_remaining_values(state: DataFrame) -> DataFrame:
        in_range = null_safe_join(ranked.drop("total"), state, keys).filter(
            "before between start and start + total - 1"
        )
        return in_range.withColumn("before", F.expr("before - start"))

    state = broadcast_or_checkpoint(
        ranked.filter("before = 0").selectExpr(*keys, "before as start", "total")
    )
    reports = []
    for iteration in count(1):
        fences = broadcast_or_checkpoint(
            compute_fences(
                compute_quantiles_from_ranks(
                    get_remaining_values(state), [*keys, "start"], QUARTILES
                )
            )
        )
        outlier_counts = broadcast_or_checkpoint(
            get_remaining_values(fences)
            .groupBy(*fences.columns)
            .agg(
                F.expr("sum(if(value < lower_fence, weight, 0)) as below"),
                F.expr(
                    "sum(if(value between lower_fence and upper_fence, 0, weight)) as removed"
                ),
            )
        )
        report_cols = (
            *keys,
            f"{iteration} as round_no",
            "total as values_in",
            "lower_fence",
            "upper_fence",
            "removed",
        )
        reports.append(outlier_counts.selectExpr(*report_cols))
        state = outlier_counts.filter("removed > 0").selectExpr(
            *keys, "start + below as start", "total - removed as total"
        )
        if state.isEmpty():
            return union_by_name(reports)


def _compute_column_fences(
    df: DataFrame, columns: Sequence[str], lower: float, upper: float, widening: float
) -> dict[str, tuple[float, float]]:
    """Return ``(lower_fence, upper_fence)`` for each column that has finite values."""
    fences = compute_fences(
        compute_exact_quantiles(
            unpivot_measures(df, columns), ["measure"], [lower, upper]
        ),
        widening,
    )
    return {row.measure: (row.lower_fence, row.upper_fence) for row in fences.collect()}
