"""Exact summary statistics, histograms and density estimates for numeric columns of any size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.frames import create_local_df, union_by_name, broadcast_or_checkpoint
from feedworks.operators.joins import null_safe_join
from feedworks.operators.quantiles import (
    STANDARD_PERCENTS,
    compute_exact_quantiles,
    compute_fences,
    unpivot_measures,
)
from feedworks.workspace import materialize_as_parquet

# Kernel cutoff radius, in bandwidths. Beyond it, the normal density underflows to zero.
_KERNEL_REACH = 39

# With this cell width and number of terms, the series expansion is accurate to machine precision within the cutoff.
_CELLS_PER_BANDWIDTH = 64
_SERIES_TERMS = 12


@dataclass(frozen=True)
class Distribution:
    """Per-group value frequencies: a ``table`` with the ``keys``, each distinct ``value`` and its count ``weight``.

    The source is scanned once and all statistics are computed from these counts. A very frequent value collapses to
    a single row, so it causes no skew.
    """

    table: DataFrame
    keys: tuple[str, ...]

    @classmethod
    def of_columns(
        cls, df: DataFrame, measures: Sequence[str], keys: Sequence[str] = ()
    ) -> Distribution:
        """Build a distribution grouped by ``keys`` and an extra ``measure`` key holding the numeric column's name."""
        group_keys = (*keys, "measure")
        counts = (
            unpivot_measures(df, measures, keys)
            .groupBy(*group_keys, "value")
            .agg(F.count("*").alias("weight"))
        )
        return cls(materialize_as_parquet(counts), group_keys)

    @classmethod
    def of_rows(cls, df: DataFrame, measures: Sequence[str]) -> Distribution:
        """Build a distribution like :meth:`of_columns`, but without pre-aggregating the values.

        This avoids shuffling them, but each statistic rescans ``df`` and the mode cannot be computed.
        """
        return cls(unpivot_measures(df, measures), ("measure",))

    def band(self, lower: float, upper: float) -> Distribution:
        """Filter the distribution to the values between two quantiles, inclusive."""
        return replace(
            self, table=self.marked(lower, upper).filter("in_band").drop("in_band")
        )

    def marked(self, lower: float, upper: float) -> DataFrame:
        """Return the table with an ``in_band`` flag for the values between two quantiles, inclusive."""
        fences = compute_fences(
            compute_exact_quantiles(self.table, self.keys, [lower, upper]), widening=0
        )
        in_band = "value between lower_fence and upper_fence as in_band"
        return self._joined(fences).selectExpr(*self.table.columns, in_band)

    def summary(self) -> DataFrame:
        """Compute each group's count, standard quantiles, min, max, mean and mode (the smallest one on ties)."""
        # Group by weight first, so that ties for the mode resolve to the smallest value.
        stats = (
            self.table.groupBy(*self.keys, "weight")
            .agg(
                F.min("value").alias("least"),
                F.max("value").alias("most"),
                F.expr("sum(value * weight)").alias("amount"),
                F.sum("weight").alias("occurrences"),
            )
            .groupBy(*self.keys)
            .agg(
                F.min("least").alias("min_value"),
                F.max("most").alias("max_value"),
                F.expr("sum(amount) / sum(occurrences)").alias("mean_value"),
                F.max_by("least", "weight").alias("mode_value"),
            )
        )
        probabilities = [percent / 100 for percent in STANDARD_PERCENTS]
        quantiles = compute_exact_quantiles(
            self.table, self.keys, probabilities
        ).selectExpr(
            *self.keys,
            "total as value_count",
            *(
                f"quantiles[{index}] as p{percent:02d}"
                for index, percent in enumerate(STANDARD_PERCENTS)
            ),
        )
        return null_safe_join(quantiles, stats, self.keys)

    def histogram(self) -> DataFrame:
        """Return ``bin``, both edges and ``value_count`` per group and equal-width bin, including empty bins.

        The number of bins is the larger of the Sturges and Freedman-Diaconis estimates. Only the last bin includes its
        upper edge. A constant group gets one bin of width 1.
        """
        sturges = "length(bin(total - 1)) + 1"
        freedman_diaconis = (
            "ceil(try_divide(most - least, 2 * (q3 - q1) / cbrt(total)))"
        )
        grid = broadcast_or_checkpoint(
            compute_exact_quantiles(self.table, self.keys, [0, 0.25, 0.75, 1])
            .selectExpr(
                "*",
                "quantiles[0] least",
                "quantiles[1] q1",
                "quantiles[2] q3",
                "quantiles[3] most",
            )
            .selectExpr(
                *self.keys,
                "if(least = most, least - 0.5D, least) as low",
                "if(least = most, most + 0.5D, most) as high",
                f"if(least = most, 1, int(greatest({sturges}, {freedman_diaconis}))) as bins",
            )
        )

        def edge_sql(index: str) -> str:
            return f"if({index} = bins, high, low + (high - low) * ({index}) / bins)"

        # Floating-point division can be off by one bin for a value on an edge, so correct it against the edges.
        bin_sql = f"guess - int(value < {edge_sql('guess - 1')}) + int(guess < bins and value >= {edge_sql('guess')})"
        binned = (
            null_safe_join(self.table, grid, self.keys)
            .selectExpr(
                "*",
                "least(bins, int((value - low) / (high - low) * bins) + 1) as guess",
            )
            .selectExpr(*grid.columns, f"{bin_sql} as bin", "weight")
        )
        all_bins = grid.selectExpr(
            "*", "explode(sequence(1, bins)) as bin", "0L as weight"
        )
        return (
            binned.unionByName(all_bins)
            .groupBy(*grid.columns, "bin")
            .agg(F.sum("weight").alias("value_count"))
            .selectExpr(
                *self.keys,
                "bin",
                f"{edge_sql('bin - 1')} lower_edge",
                f"{edge_sql('bin')} upper_edge",
                "value_count",
            )
        )

    def density(self, num_points: int = 200) -> DataFrame:
        """Compute each group's Gaussian kernel density estimate at evenly spaced ``x``, using Scott's bandwidth.

        Uses the fast Gauss transform of Yang, Duraiswami, Gumerov and Davis (ICCV 2003). The values in each narrow cell
        are aggregated into a few moments, and each cell is evaluated only at the grid points within the kernel cutoff.
        Constant groups produce no rows.
        """
        means = self.table.groupBy(*self.keys).agg(
            F.expr("sum(value * weight) / sum(weight)").alias("mean")
        )
        stddev = "sqrt(try_divide(sum(weight * pow(value - mean, 2)), sum(weight) - 1))"
        grid = broadcast_or_checkpoint(
            self._joined(means)
            .groupBy(*self.keys)
            .agg(
                F.min("value").alias("low"),
                F.max("value").alias("high"),
                F.sum("weight").alias("total"),
                F.expr(f"{stddev} * pow(sum(weight), -0.2D)").alias("bandwidth"),
            )
            .filter("low < high")
        )
        last_step = num_points - 1
        x = f"if(step = {last_step}, high, low + (high - low) * step / {last_step})"

        def cutoff_sql(sign: str) -> str:
            return f"(cell {sign} {_KERNEL_REACH}) * bandwidth / (high - low) * {last_step}"

        # ``cell``, ``offset`` (cell to value) and ``gap`` (cell to grid point) are all measured in bandwidths.
        terms = range(_SERIES_TERMS)
        moments = (
            f"sum(weight * exp(-offset * offset / 2){' * offset' * k}) / factorial({k})"
            for k in terms
        )
        series = " + ".join(f"moments[{k}] * pow(gap, {k})" for k in terms)
        steps_sql = f"sequence(int(greatest({cutoff_sql('-')}, 0)), int(least({cutoff_sql('+')} + 1, {last_step})))"
        kernels = (
            null_safe_join(self.table, grid, self.keys)
            .withColumn("scaled", F.expr("(value - low) / bandwidth"))
            .withColumn(
                "cell",
                F.rint(F.col("scaled") * _CELLS_PER_BANDWIDTH) / _CELLS_PER_BANDWIDTH,
            )
            .withColumn("offset", F.expr("scaled - cell"))
            .groupBy(*grid.columns, "cell")
            .agg(F.array(*map(F.expr, moments)).alias("moments"))
            .withColumn("step", F.explode(F.expr(steps_sql)))
            .withColumn("gap", F.expr(f"({x} - low) / bandwidth - cell"))
            .withColumn(
                "mass",
                F.expr(
                    f"exp(-gap * gap / 2) * ({series}) / (total * bandwidth * sqrt(2 * pi()))"
                ),
            )
            .select(*self.keys, "step", "mass")
        )
        all_points = grid.selectExpr("*", f"explode(sequence(0, {last_step})) as step")
        return (
            union_by_name(
                [
                    kernels,
                    all_points.selectExpr(
                        *self.keys, "step", f"{x} as x", "0D as mass"
                    ),
                ]
            )
            .groupBy(*self.keys, F.expr("step + 1 as point"))
            .agg(F.max("x").alias("x"), F.sum("mass").alias("density"))
        )

    def _joined(self, group_stats: DataFrame) -> DataFrame:
        return null_safe_join(
            self.table, broadcast_or_checkpoint(group_stats), self.keys
        )


def summarize_measures(
    df: DataFrame, measures: Sequence[str], trim: tuple[float, float] = (0.01, 0.99)
) -> DataFrame:
    """Return two :meth:`Distribution.summary` rows per column: band ``all``, and band ``trimmed`` without the tails."""
    bands = ("all", "trimmed")
    flagged = Distribution.of_columns(df, measures).marked(*trim)
    banded = (
        flagged.withColumn("band", F.explode(F.lit(list(bands))))
        .filter("band = 'all' or in_band")
        .drop("in_band")
    )
    summary = Distribution(banded, ("measure", "band")).summary()
    all_groups = create_local_df(
        df.sparkSession, product(measures, bands), "measure string, band string"
    )
    return all_groups.join(summary, ["measure", "band"], "left").fillna(
        {"value_count": 0}
    )
