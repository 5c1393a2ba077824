"""Distribution, outlier and drift statistics for the billing measures."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.operators import drift, outliers
from feedworks.operators.billing import filter_valid_month_bills
from feedworks.operators.distribution import Distribution, summarize_measures
from feedworks.operators.quantiles import (
    TUKEY_IQR_MULTIPLIER,
    estimate_measure_quantiles,
)
from feedworks.plans.defaults import FIRST_HALF_YEAR, SECOND_HALF_YEAR
from feedworks.schemas import MEASURES
from feedworks.sources.tables import read_table

logger = logging.getLogger(__name__)

_BILL = ("issue_month", "phone_number", "carrier")
_SCREENED = ("ll_call", "bill_total", "main_balance")


def quantile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quantiles, min, max, mean and mode for every measure, with and without its 1% tails."""
    return summarize_measures(_read_bills(spark, data_dir), MEASURES)


def quantile_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the standard quantiles of every measure per carrier in a single pass."""
    return estimate_measure_quantiles(
        _read_bills(spark, data_dir), MEASURES, ["carrier"]
    )


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of bill totals with automatically sized bins, excluding the 1% tails."""
    return _trimmed_totals_distribution(spark, data_dir).histogram().drop("measure")


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of bill totals at 200 points, excluding the 1% tails."""
    return _trimmed_totals_distribution(spark, data_dir).density().drop("measure")


def filter_outliers(
    spark: SparkSession, data_dir: str, widening: float = TUKEY_IQR_MULTIPLIER
) -> DataFrame:
    """Keep the bills whose calls, total and balance all lie within the IQR fences, and log the outlier counts."""
    flagged_df = outliers.flag_outliers(
        _read_bills(spark, data_dir), _SCREENED, widening=widening
    )
    logger.info(
        "outlier filter: %s",
        outliers.compute_outlier_shares(flagged_df).first().asDict(),
    )
    return outliers.drop_outliers(flagged_df).select(*_BILL, *_SCREENED)


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many bills the outlier filter removes and keeps per carrier."""
    return outliers.compute_outlier_shares(
        outliers.flag_outliers(_read_bills(spark, data_dir), _SCREENED), ["carrier"]
    )


def filter_quantile_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the bills whose total lies between the 5th and 95th percentiles."""
    return outliers.keep_quantile_band(
        _read_bills(spark, data_dir), "bill_total", 0.05, 0.95
    ).select(*_BILL, "bill_total")


def trim_outliers_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's outlier fences for bill totals, trimming iteratively until no outliers remain."""
    bills_df = _read_bills(spark, data_dir).filter("carrier is not null")
    return outliers.trim_until_stable(
        Distribution.of_columns(bills_df, ["bill_total"], ["carrier"])
    ).drop("measure")


def psi_equal_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of bill totals between the two half-years, using equal-width bins."""
    psi_df = _compute_half_year_psi(spark, data_dir, ["bill_total"], ["bins"])
    return drift.explode_stability_bins(psi_df).drop("measure", "bucket_type")


def psi_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PSI of data usage between the two half-years, binned by the first half-year's deciles."""
    psi_df = _compute_half_year_psi(spark, data_dir, ["ll_data"], ["quantiles"])
    return drift.explode_stability_bins(psi_df).drop("measure", "bucket_type")


def psi_quantile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PSI of every measure between the two half-years, binned by approximate deciles."""
    psi_df = _compute_half_year_psi(spark, data_dir, MEASURES, ["estimated_quantiles"])
    return drift.explode_stability_bins(psi_df).drop("bucket_type")


def psi_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one PSI value per measure and binning strategy."""
    psi_df = _compute_half_year_psi(spark, data_dir, MEASURES, ["bins", "quantiles"])
    return psi_df.select(
        "measure", "bucket_type", "expected_size", "actual_size", "psi"
    )


def monthly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's monthly drift per carrier, using the carrier's first month as the baseline."""
    bills_df = filter_valid_month_bills(_read_bills(spark, data_dir)).filter(
        "carrier is not null"
    )
    drift_df = drift.compute_drift_since_first_period(
        bills_df, MEASURES, ["carrier"], "issue_month"
    )
    return drift_df.withColumnRenamed("baseline", "baseline_month")


def _read_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bill_history")


def _trimmed_totals_distribution(spark: SparkSession, data_dir: str) -> Distribution:
    return Distribution.of_rows(_read_bills(spark, data_dir), ["bill_total"]).band(
        0.01, 0.99
    )


def _compute_half_year_psi(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str],
    bucket_types: Sequence[str],
) -> DataFrame:
    bills_df = _read_bills(spark, data_dir)
    expected_df, actual_df = (
        bills_df.filter(F.col("issue_month").isin(*months))
        for months in (FIRST_HALF_YEAR, SECOND_HALF_YEAR)
    )
    return drift.compute_population_stability(
        expected_df, actual_df, measures, bucket_types
    )
