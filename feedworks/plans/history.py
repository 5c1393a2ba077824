"""Queries over registration and billing history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedworks.operators import billing, registrations
from feedworks.sources.tables import read_table


def subscriber_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each phone number's carrier, owner and pay type, with validity months."""
    return registrations.build_registration_versions(
        read_table(spark, data_dir, "subscriber_history")
    )


def carrier_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the phone numbers that switched carriers each month, and how many kept the same owner."""
    return registrations.count_carrier_switches(
        read_table(spark, data_dir, "subscriber_history")
    )


def numbers_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identity documents with more than one currently registered phone number."""
    current_registrations = registrations.get_current_registrations(
        read_table(spark, data_dir, "subscriber_history")
    )
    return registrations.find_shared_documents(current_registrations)


def bills_with_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each phone number's monthly bill total to its registration as of that month."""
    return registrations.with_registration_as_of(
        billing.compute_monthly_totals(read_table(spark, data_dir, "bill_history")),
        "issue_month",
        read_table(spark, data_dir, "subscriber_history"),
        ["import_month", "carrier", "idcard", "dob", "province"],
    )


def trimmed_revenue_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly revenue by carrier and province, with and without outliers."""
    return billing.compute_revenue_by_province(
        read_table(spark, data_dir, "bill_history")
    )


def usage_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and trailing three-month usage features per phone number for scoring."""
    return billing.compute_trailing_usage(read_table(spark, data_dir, "bill_history"))
