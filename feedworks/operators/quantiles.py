"""Exact and approximate quantiles for groups of any size.

Spark's ``percentile`` collects a group's distinct values in one buffer. Instead, a first scan builds a histogram of
narrow bins (the ``cell`` column) to locate the bin containing each target rank. A second scan filters to those few
bins, so only their distinct values are shuffled and sorted.

All functions take a table with one or more ``keys``, a finite ``value`` and its occurrence count ``weight``.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.frames import coalesce_for_sketch, broadcast_or_checkpoint
from feedworks.operators.joins import null_safe_join
from feedworks.operators.ranking import with_running_total

STANDARD_PERCENTS = (1, 5, 10, 25, 50, 75, 90, 95, 99)
QUARTILES = (0.25, 0.75)
TUKEY_IQR_MULTIPLIER = 1.5
SKETCH_ACCURACY = 10_000

# A bin that may hold more distinct values than this is sorted across multiple tasks.
MAX_CELL_VALUES = 1_000_000

# Bins are 0.4% wide on a logarithmic scale and preserve value order. The logarithm of any double exceeds -750,
# so a bin index has the same sign as its values, and a group has fewer than a million bins.
_CELL_EXPR = (
    "if(value = 0, 0, bigint(signum(value)) * floor((ln(abs(value)) + 750) * 256))"
)


def unpivot_measures(
    df: DataFrame, measures: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the finite values of numeric columns into ``keys..., measure, value, weight``."""
    return (
        df.selectExpr(*keys, *(f"double(`{name}`) as `{name}`" for name in measures))
        .unpivot(list(keys), list(measures), "measure", "value")
        .filter("abs(value) < double('inf')")
        .selectExpr("*", "1L as weight")
    )


def compute_exact_quantiles(
    values_df: DataFrame,
    keys: Sequence[str],
    levels: Sequence[float],
    max_cell_values: int = MAX_CELL_VALUES,
) -> DataFrame:
    """Return each group's ``total`` weight and an array of ``quantiles``, interpolated at ``level * (total - 1)``."""
    binned_df = values_df.selectExpr(*keys, "value", "weight", f"{_CELL_EXPR} as cell")
    bin_window = Window.partitionBy(*keys).orderBy("cell")
    histogram_df = (
        binned_df.groupBy(*keys, "cell")
        .agg(
            F.sum("weight").alias("weight"),
            F.expr("if(min(value) = max(value), 1, count(*)) as most_values"),
        )
        .withColumn("before", F.sum("weight").over(bin_window) - F.col("weight"))
        .withColumn("total", F.sum("weight").over(Window.partitionBy(*keys)))
    )
    target_bins_df = broadcast_or_checkpoint(
        _select_quantile_rows(histogram_df, levels)
        .selectExpr(
            *keys, "cell", "before as cell_start", "total as group_total", "most_values"
        )
        .distinct()
    )

    bin_keys = [*keys, "cell"]
    candidates_df = (
        null_safe_join(binned_df, target_bins_df, bin_keys)
        .groupBy(*target_bins_df.columns, "value")
        .agg(F.sum("weight").alias("weight"))
    )
    if target_bins_df.filter(f"most_values > {max_cell_values}").isEmpty():
        running_total = F.sum("weight").over(
            Window.partitionBy(*bin_keys).orderBy("value")
        )
        ranked_df = candidates_df.withColumn("before", running_total - F.col("weight"))
    else:
        ranked_df = with_running_total(
            candidates_df, bin_keys, ["value"], F.col("weight")
        )
    ranked_df = ranked_df.selectExpr(
        *keys,
        "value",
        "weight",
        "cell_start + before as before",
        "group_total as total",
    )
    return compute_quantiles_from_ranks(ranked_df, keys, levels)


def compute_quantiles_from_ranks(
    ranked_df: DataFrame, keys: Sequence[str], levels: Sequence[float]
) -> DataFrame:
    """Like :func:`compute_exact_quantiles`, for distinct values with precomputed ``before`` and ``total`` weights."""
    return (
        _select_quantile_rows(ranked_df, levels)
        .repartition(*keys)
        .groupBy(*keys, "total", "level_no")
        .agg(
            F.expr(
                "min(value) + (max(value) - min(value)) * max(rest) / max(denominator) as quantile"
            )
        )
        .groupBy(*keys, "total")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(level_no, quantile))).quantile as quantiles"
            )
        )
    )


def compute_fences(
    quantiles_df: DataFrame, widening: float = TUKEY_IQR_MULTIPLIER
) -> DataFrame:
    """Convert ``quantiles`` pairs to ``lower_fence, upper_fence``, each extended by ``widening`` times their range."""
    margin = f"{float(widening)}D * (quantiles[1] - quantiles[0])"
    fences = {
        "lower_fence": F.expr(f"quantiles[0] - {margin}"),
        "upper_fence": F.expr(f"quantiles[1] + {margin}"),
    }
    return quantiles_df.withColumns(fences).drop("quantiles")


def estimated_quantiles(levels: Sequence[float]) -> Column:
    """Aggregate unweighted ``value`` into an array of quantiles in one pass, with a rank error of at most 0.01%."""
    return F.percentile_approx(
        "value", [float(level) for level in levels], SKETCH_ACCURACY
    )


def estimate_measure_quantiles(
    df: DataFrame, measures: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return the exact ``value_count`` and a quantile ``estimate`` per ``keys``, measure and standard ``percent``."""
    estimates = estimated_quantiles([percent / 100 for percent in STANDARD_PERCENTS])
    estimate_by_percent = F.map_from_arrays(F.lit(list(STANDARD_PERCENTS)), "estimates")
    return (
        unpivot_measures(coalesce_for_sketch(df), measures, keys)
        .groupBy(*keys, "measure")
        .agg(F.count("*").alias("value_count"), estimates.alias("estimates"))
        .select("*", F.explode(estimate_by_percent).alias("percent", "estimate"))
        .select(*keys, "measure", "percent", "value_count", "estimate")
    )


def _select_quantile_rows(ranked_df: DataFrame, levels: Sequence[float]) -> DataFrame:
    """Select the one or two rows that bracket each level's position, using ``before, weight, total``.

    Positions use integer arithmetic (``place + rest / denominator``), so a quantile that falls on a value is exact.
    """
    fractions = [Fraction(level).limit_denominator(10**6) for level in levels]
    if not all(0 <= fraction <= 1 for fraction in fractions):
        raise ValueError("quantile levels lie between 0 and 1")
    level_tuples = ", ".join(
        f"({i}, {f.numerator}, {f.denominator})" for i, f in enumerate(fractions)
    )
    scaled_position = "(total - 1) * numerator"
    return (
        ranked_df.selectExpr(
            "*", f"inline(array({level_tuples})) as (level_no, numerator, denominator)"
        )
        .selectExpr(
            "*",
            f"{scaled_position} div denominator as place",
            f"mod({scaled_position}, denominator) as rest",
        )
        .filter("before <= place + int(rest > 0) and place < before + weight")
    )
