"""Monthly usage metrics and revenue reports from the billing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedworks.frames import broadcast_or_checkpoint
from feedworks.functions.dates import is_valid_month, month_index, quarter_of
from feedworks.functions.numbers import finite_or_null
from feedworks.operators.joins import null_safe_join
from feedworks.operators.quantiles import (
    QUARTILES,
    compute_exact_quantiles,
    compute_fences,
)
from feedworks.workspace import materialize_as_parquet


def filter_valid_month_bills(bills_df: DataFrame) -> DataFrame:
    """Return the bills with a valid ``issue_month``."""
    return bills_df.filter(is_valid_month("issue_month"))


def compute_monthly_totals(bills_df: DataFrame) -> DataFrame:
    """Count ``bills`` and sum finite ``bill_total`` values per phone number and valid month."""
    grouped = filter_valid_month_bills(bills_df).groupBy("phone_number", "issue_month")
    return grouped.agg(
        F.count("*").alias("bills"),
        F.sum(finite_or_null("bill_total")).alias("bill_total"),
    )


def calendar_month_window(start: int, end: int) -> WindowSpec:
    """Return a window per phone number from ``start`` to ``end`` calendar months relative to the current row."""
    return (
        Window.partitionBy("phone_number")
        .orderBy(month_index("issue_month"))
        .rangeBetween(start, end)
    )


def compute_trailing_usage(bills_df: DataFrame) -> DataFrame:
    """Compute monthly call time and spend per phone number, with trailing three-month aggregates.

    Bills are deduplicated first. A month without a bill is treated as missing, not zero, and there is no look-ahead.
    """
    trailing_window = calendar_month_window(-2, 0)
    return (
        filter_valid_month_bills(bills_df)
        .distinct()
        .groupBy("phone_number", "issue_month")
        .agg(
            F.zeroifnull(F.sum("ll_call")).alias("call_seconds"),
            F.zeroifnull(F.sum(finite_or_null("bill_total"))).alias("spend"),
        )
        .withColumns(
            {
                "previous_spend": F.max("spend").over(calendar_month_window(-1, -1)),
                "months_3m": F.count("*").over(trailing_window).cast("int"),
                "mean_spend_3m": F.avg("spend").over(trailing_window),
                "max_spend_3m": F.max("spend").over(trailing_window),
                "mean_call_seconds_3m": F.avg("call_seconds").over(trailing_window),
            }
        )
    )


def compute_revenue_by_province(bills_df: DataFrame) -> DataFrame:
    """Compute revenue per quarter, carrier and province from deduplicated bills, with and without outliers.

    Outliers are bills outside the IQR fences computed per carrier and quarter, across all provinces.
    """
    carrier_keys = ["quarter", "carrier"]
    province_keys = [*carrier_keys, "province"]
    totals_df = materialize_as_parquet(
        filter_valid_month_bills(bills_df)
        .filter(finite_or_null("bill_total").isNotNull())
        .distinct()
        .withColumn("quarter", quarter_of("issue_month"))
        .selectExpr(*province_keys, "bill_total as value", "1L as weight")
    )
    revenue_df = (
        null_safe_join(
            totals_df,
            broadcast_or_checkpoint(
                compute_fences(
                    compute_exact_quantiles(totals_df, carrier_keys, QUARTILES)
                )
            ),
            carrier_keys,
        )
        .withColumn("is_usual", F.expr("value between lower_fence and upper_fence"))
        .groupBy(*province_keys)
        .agg(
            F.count("*").alias("bills"),
            F.expr("count_if(not is_usual) as outliers"),
            F.sum("value").alias("revenue"),
            F.expr("sum(if(is_usual, value, 0)) as trimmed_revenue"),
        )
    )
    medians_df = compute_exact_quantiles(totals_df, province_keys, [0.5]).selectExpr(
        *province_keys, "quantiles[0] as median_bill"
    )
    report_df = null_safe_join(revenue_df, medians_df, province_keys)
    return report_df.select(
        *province_keys, "bills", "outliers", "revenue", "median_bill", "trimmed_revenue"
    )
