"""Drift detection for numeric columns using the population stability index (PSI).

Bin edges are computed from the baseline only. All other values are binned map-side, so only counts are
shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.frames import (
    coalesce_for_sketch,
    create_local_df,
    union_by_name,
    broadcast_or_checkpoint,
)
from feedworks.functions.numbers import finite_or_null
from feedworks.operators.joins import null_safe_join
from feedworks.operators.quantiles import (
    estimated_quantiles,
    compute_exact_quantiles,
    unpivot_measures,
)

BINS = 10

# Proportion substituted for an empty bin, to avoid taking the logarithm of zero.
EMPTY_SHARE = 0.0001


def equal_width_edges(
    values: DataFrame, keys: Sequence[str], bins: int = BINS
) -> DataFrame:
    """Compute each group's bin ``edges``, evenly spaced from the minimum to the maximum ``value``."""
    return values.groupBy(*keys).agg(
        _evenly_spaced_edges("min(value)", "max(value)", bins).alias("edges")
    )


def quantile_edges(
    values: DataFrame, keys: Sequence[str], bins: int = BINS
) -> DataFrame:
    """Compute each group's bin ``edges`` at exact, evenly spaced quantiles of ``value``."""
    quantiles = compute_exact_quantiles(
        values, keys, [n / bins for n in range(bins + 1)]
    )
    return quantiles.selectExpr(*keys, "quantiles as edges")


def estimated_quantile_edges(
    values: DataFrame, keys: Sequence[str], bins: int = BINS
) -> DataFrame:
    """Approximate :func:`quantile_edges` without a sort. Inner edges are estimates; the outer two are exact."""
    inner_edges = estimated_quantiles([n / bins for n in range(1, bins)])
    edges = F.concat(F.array(F.min("value")), inner_edges, F.array(F.max("value")))
    return coalesce_for_sketch(values).groupBy(*keys).agg(edges.alias("edges"))


BUCKET_TYPES = {
    "bins": equal_width_edges,
    "quantiles": quantile_edges,
    "estimated_quantiles": estimated_quantile_edges,
}


def assign_bin(bins: int = BINS, edges_col: str = "edges") -> Column:
    """Return the 1-based bin of ``value``, or null if out of range. Only the last bin includes its upper edge."""
    increments = "".join(f" + int(value >= {edges_col}[{n}])" for n in range(1, bins))
    return F.expr(
        f"case when value between {edges_col}[0] and {edges_col}[{bins}] then 1{increments} end"
    )


def count_per_bin(bins: int = BINS, weight: str = "1L") -> Column:
    """Aggregate the ``bin`` column into an array with one count, or total ``weight``, per bin."""
    return F.expr(
        f"array({', '.join(f'coalesce(sum(if(bin = {n}, {weight}, 0)), 0)' for n in range(1, bins + 1))})"
    )


def stability_index(
    expected_counts: str, expected_size: str, actual_counts: str, actual_size: str
) -> Column:
    """Compute the PSI of two bin count arrays, or null if a sample is empty. Sizes include out-of-range values."""

    def proportions_sql(counts: str, size: str) -> str:
        return f"transform({counts}, n -> if(n = 0, {EMPTY_SHARE}D, n / {size}))"

    expected = proportions_sql(expected_counts, expected_size)
    actual = proportions_sql(actual_counts, actual_size)
    psi = f"aggregate(zip_with({expected}, {actual}, (e, a) -> (e - a) * ln(e / a)), 0D, (sum, term) -> sum + term)"
    return F.expr(f"case when {expected_size} > 0 and {actual_size} > 0 then {psi} end")


def compute_population_stability(
    expected: DataFrame,
    actual: DataFrame,
    measures: Sequence[str],
    bucket_types: Sequence[str] = ("bins",),
    bins: int = BINS,
) -> DataFrame:
    """Compare the finite values of two DataFrames, column by column, for each of the given :data:`BUCKET_TYPES`.

    Returns one row per ``measure`` and ``bucket_type``, with ``edges``, both samples' sizes and bin counts, and
    ``psi``.
    """
    keys = ["measure", "bucket_type"]
    baseline = unpivot_measures(expected, measures)
    edges_by_type = _compute_edges_by_type(baseline, bucket_types, bins)
    edges = edges_by_type.unpivot("measure", list(bucket_types), "bucket_type", "edges")
    samples = {"expected": baseline, "actual": unpivot_measures(actual, measures)}
    # Bin each value for all bucket types in one pass, then unpivot only the few aggregated bin combinations.
    partial_counts = (
        union_by_name(
            values.withColumn("is_expected", F.lit(name == "expected"))
            for name, values in samples.items()
        )
        .join(edges_by_type, "measure", "left")
        .groupBy(
            "measure",
            "is_expected",
            *(
                assign_bin(bins, bucket_type).alias(bucket_type)
                for bucket_type in bucket_types
            ),
        )
        .count()
        .unpivot(
            ["measure", "is_expected", "count"],
            list(bucket_types),
            "bucket_type",
            "bin",
        )
        .selectExpr(
            *keys,
            "bin",
            "if(is_expected, count, 0) as expected",
            "if(is_expected, 0, count) as actual",
        )
    )
    counts = partial_counts.groupBy(*keys).agg(
        *(F.sum(name).alias(f"{name}_size") for name in samples),
        *(count_per_bin(bins, name).alias(f"{name}_counts") for name in samples),
    )
    pairs = [
        (measure, bucket_type) for measure in measures for bucket_type in bucket_types
    ]
    return (
        create_local_df(
            expected.sparkSession, pairs, "measure string, bucket_type string"
        )
        .join(edges, keys, "left")
        .join(counts, keys, "left")
        .fillna({"expected_size": 0, "actual_size": 0})
        .withColumn(
            "psi",
            stability_index(
                "expected_counts", "expected_size", "actual_counts", "actual_size"
            ),
        )
    )


def _compute_edges_by_type(
    baseline: DataFrame, bucket_types: Sequence[str], bins: int
) -> DataFrame:
    """Return one row per measure with a column of edges for each bucket type.

    Quantile edges include the min and max, so equal-width edges are derived from them without another scan.
    """
    first_type, *other_types = [
        bucket_type for bucket_type in bucket_types if bucket_type != "bins"
    ] or ["bins"]
    edges = BUCKET_TYPES[first_type](baseline, ["measure"], bins).toDF(
        "measure", first_type
    )
    for bucket_type in other_types:
        edges = edges.join(
            BUCKET_TYPES[bucket_type](baseline, ["measure"], bins).toDF(
                "measure", bucket_type
            ),
            "measure",
        )
    return broadcast_or_checkpoint(
        edges.withColumn(
            "bins",
            _evenly_spaced_edges(f"{first_type}[0]", f"{first_type}[{bins}]", bins),
        )
    )


def _evenly_spaced_edges(low: str, high: str, bins: int) -> Column:
    lower_edges = [f"{low} + ({high} - {low}) * {n} / {bins}" for n in range(bins)]
    return F.expr(f"array({', '.join(lower_edges)}, {high})")


def explode_stability_bins(psi_df: DataFrame) -> DataFrame:
    """Explode :func:`compute_population_stability` output to one row per bin, dropping rows with a null PSI."""
    return (
        psi_df.filter("psi is not null")
        .selectExpr("*", "explode(sequence(1, size(expected_counts))) as bin")
        .selectExpr(
            "measure",
            "bucket_type",
            "bin",
            "edges[bin - 1] as lower_edge",
            "edges[bin] as upper_edge",
            "expected_counts[bin - 1] as expected_count",
            "actual_counts[bin - 1] as actual_count",
            "psi",
        )
    )


def compute_drift_since_first_period(
    df: DataFrame,
    measures: Sequence[str],
    keys: Sequence[str],
    period: str,
    bins: int = BINS,
) -> DataFrame:
    """Compute the PSI per ``keys``, measure and calendar ``period``.

    Each group's first period with values is its baseline and provides the quantile bin edges.
    """
    group_keys = [*keys, "measure"]
    values = unpivot_measures(df, measures, [*keys, period])
    period_maxima = df.groupBy(*keys, period).agg(
        *(F.max(finite_or_null(name)).alias(name) for name in measures)
    )
    non_empty_periods = unpivot_measures(period_maxima, measures, [*keys, period])
    first_periods = broadcast_or_checkpoint(
        non_empty_periods.groupBy(*group_keys).agg(F.min(period).alias(period))
    )
    candidates = df.filter(F.col(period) <= first_periods.agg(F.max(period)).first()[0])
    baseline = null_safe_join(
        unpivot_measures(candidates, measures, [*keys, period]),
        first_periods,
        [*group_keys, period],
    )
    edges = quantile_edges(baseline, group_keys, bins)
    period_window = Window.partitionBy(*group_keys).orderBy(period)
    return (
        null_safe_join(values, broadcast_or_checkpoint(edges), group_keys)
        .withColumn("bin", assign_bin(bins))
        .groupBy(*group_keys, period)
        .agg(F.count("*").alias("value_count"), count_per_bin(bins).alias("counts"))
        .withColumn(
            "first",
            F.first(F.struct(period, "value_count", "counts")).over(period_window),
        )
        .select(
            *group_keys,
            period,
            F.col(f"first.{period}").alias("baseline"),
            "value_count",
            stability_index(
                "first.counts", "first.value_count", "counts", "value_count"
            ).alias("psi"),
        )
    )
