"""Column profiling: completeness, cardinality and consistency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.frames import coalesce_for_sketch, create_local_df
from feedworks.functions.dates import quarter_of
from feedworks.operators.joins import frequent_items, build_hot_key_condition
from feedworks.operators.ranking import asc_nulls_last_order, with_row_number

# 2^14 registers per HyperLogLog sketch give a standard error of 0.8%.
_SKETCH_BITS = 14


def profile(df: DataFrame) -> DataFrame:
    """Compute exact counts and rates of missing, distinct and duplicate values per column in a single scan."""
    value_counts_df = (
        _unpivot_columns(df, df.columns).groupBy("column_name", "value").count()
    )
    zero_counts_df = create_local_df(
        df.sparkSession,
        [(name, None, 0) for name in df.columns],
        value_counts_df.schema.toNullable(),
    )
    unique_rate = "coalesce(try_divide(count_unique, count_not_nan), 0)"
    return (
        value_counts_df.unionByName(zero_counts_df)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("total_row"),
            F.expr("sum(if(value is null, count, 0))").alias("count_nan"),
            F.expr("sum(if(value is null, 0, count))").alias("count_not_nan"),
            F.count("value").alias("count_unique"),
        )
        .selectExpr(
            "*",
            "try_divide(count_not_nan, total_row) as not_nan_on_total_rate",
            f"{unique_rate} as unique_on_not_nan_rate",
            f"1 - {unique_rate} as duplicated_on_not_nan_rate",
        )
    )


def estimate_profile(df: DataFrame) -> DataFrame:
    """Compute exact row and missing counts and an approximate distinct count per column, shuffling only sketches."""

    def build_column_stats(name: str) -> Column:
        approx_distinct = F.hll_sketch_estimate(distinct_sketch(name))
        return F.struct(
            F.count(name).alias("filled"), approx_distinct.alias("estimate")
        ).alias(name)

    return (
        _normalize_nan_and_zero(coalesce_for_sketch(df), df.columns)
        .agg(F.count("*").alias("total_row"), *map(build_column_stats, df.columns))
        .unpivot("total_row", df.columns, "column_name", "figures")
        .selectExpr(
            "column_name",
            "total_row",
            "total_row - figures.filled as count_nan",
            "least(figures.estimate, figures.filled) as approx_unique",
        )
    )


def find_conflicting_rows(
    df: DataFrame,
    key: str,
    compare_cols: Sequence[str] | None = None,
    excluded_keys: Sequence = (),
) -> DataFrame:
    """Return the distinct combinations of ``compare_cols`` (default: all other columns) for keys with more than one.

    Null counts as a value, but null keys are skipped. ``variant_no`` numbers a key's combinations in ascending order
    and ``variants`` counts them.
    """
    compare_cols = (
        [name for name in df.columns if name != key]
        if compare_cols is None
        else compare_cols
    )
    keyed_df = df.filter(F.isnotnull(key) & ~F.col(key).isin(*excluded_keys)).select(
        key, *compare_cols
    )
    order_by = asc_nulls_last_order(compare_cols)
    is_hot = build_hot_key_condition(keyed_df, [key])

    # Regular keys reuse one shuffle for deduplication and numbering. Hot keys are numbered across range partitions.
    key_window = Window.partitionBy(key)
    variant_columns = {
        "variant_no": F.row_number().over(key_window.orderBy(*order_by)),
        "variants": F.count("*").over(key_window),
    }
    regular_df = (
        keyed_df.filter(~is_hot)
        .repartition(key)
        .distinct()
        .withColumns(variant_columns)
    )
    hot_df = with_row_number(
        keyed_df.filter(is_hot).distinct(),
        [key],
        order_by,
        "variant_no",
        size="variants",
    )
    return (
        regular_df.unionByName(hot_df)
        .filter("variants > 1")
        .select(key, "variant_no", *compare_cols, "variants")
    )


def compute_fill_rates(df: DataFrame, source_col: str, period_col: str) -> DataFrame:
    """Compute each remaining column's fill rate per source and calendar period, with the previous period's rate."""
    value_cols = [name for name in df.columns if name not in (source_col, period_col)]
    period_window = Window.partitionBy(source_col, "column_name").orderBy(period_col)
    return (
        _normalize_nan_and_zero(df, df.columns)
        .groupBy(source_col, period_col)
        .agg(
            F.count("*").alias("row_count"),
            *(F.expr(f"count(`{name}`) as `{name}`") for name in value_cols),
        )
        .unpivot(
            [source_col, period_col, "row_count"], value_cols, "column_name", "filled"
        )
        .selectExpr(
            source_col,
            period_col,
            "column_name",
            "row_count",
            "filled",
            "filled / row_count as filled_rate",
        )
        .withColumn("previous_rate", F.lag("filled_rate").over(period_window))
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find values estimated to make up at least ``min_share`` of each column's non-null values, in a single scan."""
    return (
        _unpivot_columns(coalesce_for_sketch(df), columns)
        .filter("value is not null")
        .groupBy("column_name")
        .agg(
            F.count("*").alias("column_total"),
            frequent_items("value", min_share).alias("items"),
        )
        .select("*", F.inline("items"))
        .filter(F.col("count") >= F.col("column_total") * min_share)
        .selectExpr(
            "column_name", "item as value", "column_total", "count as approx_count"
        )
    )


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's non-null values into a HyperLogLog sketch of a few kilobytes."""
    return F.expr(
        f"hll_sketch_agg(nvl2(`{column}`, xxhash64(`{column}`), null), {_SKETCH_BITS})"
    )


def monthly_sketches(
    df: DataFrame, keys: Sequence[str], month_col: str, value_col: str
) -> DataFrame:
    """Compute ``row_count`` and a distinct-count ``sketch`` of ``value_col`` per ``keys`` and month."""
    grouped = coalesce_for_sketch(df).groupBy(*keys, F.col(month_col).alias("month"))
    return grouped.agg(
        F.count("*").alias("row_count"), distinct_sketch(value_col).alias("sketch")
    )


def roll_up_sketches(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up :func:`monthly_sketches` by month, quarter and year without rescanning the source rows."""
    periods = {
        "month": F.col("month"),
        "quarter": quarter_of("month"),
        "year": F.substring("month", 1, 4),
    }
    period_by_grain = F.map_from_arrays(
        F.lit(list(periods)), F.array(*periods.values())
    )
    return (
        sketches_df.select("*", F.explode(period_by_grain).alias("grain", "period"))
        .groupBy(*keys, "grain", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate"),
        )
    )


def _normalize_nan_and_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns``, replacing NaN with null and negative zero with zero."""
    float_cols = {
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    }
    return df.selectExpr(
        *(
            f"nanvl(`{c}`, null) + 0 as `{c}`" if c in float_cols else f"`{c}`"
            for c in columns
        )
    )


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    string_df = _normalize_nan_and_zero(df, columns).selectExpr(
        *(f"string(`{name}`) as `{name}`" for name in columns)
    )
    return string_df.unpivot([], list(columns), "column_name", "value")
