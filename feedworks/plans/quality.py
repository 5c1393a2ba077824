"""Completeness, cardinality and consistency checks for the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedworks.operators import profiling
from feedworks.operators.billing import filter_valid_month_bills
from feedworks.operators.conformance import VERDICT_COLUMNS, conform
from feedworks.plans.defaults import PLACEHOLDER_TOKEN
from feedworks.schemas import BILLS, SUBSCRIBERS
from feedworks.sources.tables import read_table
from feedworks.workspace import new_scratch_path

# Midpoint between a value frequency that must be reported (0.5%) and one that must not (0.3%).
FILLER_SHARE = 0.004


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact missing and distinct counts for every column of the subscriber table."""
    return profiling.profile(read_table(spark, data_dir, "subscriber_history"))


def profile_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the billing table cheaply, using approximate distinct counts."""
    return profiling.estimate_profile(read_table(spark, data_dir, "bill_history"))


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phone numbers registered with conflicting personal details, excluding the placeholder token."""
    history_df = read_table(spark, data_dir, "subscriber_history")
    return profiling.find_conflicting_rows(
        history_df, "phone_number", ["fullname", "dob", "idcard"], [PLACEHOLDER_TOKEN]
    )


def delivery_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each billing column's fill rate per carrier and month. A sudden drop indicates a broken delivery."""
    return profiling.compute_fill_rates(
        _read_bills_with_carrier(spark, data_dir), "carrier", "issue_month"
    )


def schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of both tables by carrier and first schema violation, which is null for valid rows."""
    source_tables = {SUBSCRIBERS: "subscriber_history", BILLS: "bill_history"}
    subscribers_df, bills_df = (
        conform(read_table(spark, data_dir, source), spec).selectExpr(
            f"'{spec.name}' as target", "carrier", *VERDICT_COLUMNS
        )
        for spec, source in source_tables.items()
    )
    counts_df = (
        subscribers_df.unionByName(bills_df)
        .groupBy("target", "carrier", "reason", "column_name")
        .count()
    )
    return counts_df.withColumnRenamed("count", "row_count")


def distinct_subscribers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct billed phone numbers per carrier by month, quarter and year from stored monthly sketches."""
    sketch_path = new_scratch_path(spark, "monthly_sketches")
    sketches_df = profiling.monthly_sketches(
        _read_bills_with_carrier(spark, data_dir),
        ["carrier"],
        "issue_month",
        "phone_number",
    )
    sketches_df.write.parquet(sketch_path)
    rollup_df = profiling.roll_up_sketches(
        spark.read.schema(sketches_df.schema).parquet(sketch_path), ["carrier"]
    )
    return rollup_df.withColumnsRenamed(
        {"row_count": "bills", "estimate": "approx_numbers"}
    )


def frequent_identifiers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phone numbers, IDs, names and birth dates that are frequent enough to be likely placeholders."""
    history_df = read_table(spark, data_dir, "subscriber_history")
    return profiling.find_frequent_values(
        history_df, ["phone_number", "idcard", "fullname", "dob"], FILLER_SHARE
    )


def _read_bills_with_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_month_bills(read_table(spark, data_dir, "bill_history")).filter(
        "carrier is not null"
    )
