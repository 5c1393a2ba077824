"""Current and historical phone number registrations, derived from appended monthly deliveries.

Partial aggregation deduplicates rows to one per number and month before any window function runs, so a
placeholder number with millions of rows does not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.functions.dates import is_valid_month
from feedworks.functions.text import name_key

# A number's latest row is the maximum in this sort order, with nulls lowest. The trailing columns are tie-breakers.
PRECEDENCE_COLUMNS = (
    "import_month",
    "update_date",
    "carrier",
    "idcard",
    "fullname",
    "dob",
    "address",
    "province",
    "pay_type",
)

# A change in any of these columns starts a new version of a number's registration.
VERSIONED_COLUMNS = ("carrier", "idcard", "pay_type")


def get_current_registrations(
    history_df: DataFrame,
    columns: Sequence[str] = PRECEDENCE_COLUMNS,
    **aggregates: Column,
) -> DataFrame:
    """Return ``columns`` from each number's latest row with a valid month, followed by any named ``aggregates``.

    Tie-breakers that rank after all of ``columns`` cannot affect the result, so they are neither read nor shuffled.
    """
    order_by = PRECEDENCE_COLUMNS[
        : max(map(PRECEDENCE_COLUMNS.index, columns), default=0) + 1
    ]
    return _get_latest_rows(history_df, ["phone_number"], aggregates, order_by).select(
        "phone_number", *columns, *aggregates
    )


def get_monthly_registrations(history_df: DataFrame) -> DataFrame:
    """Return the latest row for each phone number and valid month."""
    return _get_latest_rows(history_df, ["phone_number", "import_month"], {})


def build_registration_versions(history_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per number, merging consecutive deliveries with equal carrier, owner and pay type."""
    month_window = Window.partitionBy("phone_number").orderBy("import_month")
    tracked_values = F.struct(*VERSIONED_COLUMNS)
    is_new_version = ~tracked_values.eqNullSafe(
        F.lag(tracked_values).over(month_window)
    )
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy("phone_number").orderBy("version_no")
    )
    return (
        get_monthly_registrations(history_df)
        .withColumn("starts_version", is_new_version)
        .withColumn(
            "version_no", F.count_if("starts_version").over(month_window).cast("int")
        )
        .groupBy("phone_number", "version_no", *VERSIONED_COLUMNS)
        .agg(
            F.min("import_month").alias("valid_from"), F.count("*").alias("deliveries")
        )
        .select(
            "phone_number",
            "version_no",
            *VERSIONED_COLUMNS,
            "valid_from",
            next_valid_from.alias("valid_to"),
            "deliveries",
        )
    )


def count_carrier_switches(history_df: DataFrame) -> DataFrame:
    """Count the numbers that switched carrier, and how many kept their owner, per month and carrier pair."""
    month_window = Window.partitionBy("phone_number").orderBy("import_month")
    return (
        get_monthly_registrations(history_df)
        .withColumn("previous", F.lag(F.struct("carrier", "idcard")).over(month_window))
        .filter("previous.carrier != carrier")
        .groupBy(
            "import_month",
            F.expr("previous.carrier as from_carrier"),
            F.expr("carrier as to_carrier"),
        )
        .agg(
            F.count("*").alias("switches"),
            F.expr("count_if(previous.idcard = idcard) as same_owner"),
        )
    )


def find_shared_documents(current_df: DataFrame) -> DataFrame:
    """Find ID documents with multiple current numbers, and count their distinct carriers, birth dates and names."""
    return (
        current_df.filter("idcard is not null")
        .groupBy("idcard")
        .agg(
            F.count("*").alias("numbers"),
            F.count_distinct("carrier").alias("carriers"),
            F.count_distinct("dob").alias("birth_dates"),
            F.count_distinct(name_key("fullname")).alias("names"),
        )
        .filter("numbers > 1")
    )


def with_registration_as_of(
    monthly_df: DataFrame, month_col: str, history_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``columns`` from the latest registration at or before ``month_col`` to a table unique by number and month.

    This as-of join unions both sides, orders them by month and forward-fills the last registration, which avoids
    joining each row to all earlier registrations of its number.
    """
    registrations_df = get_monthly_registrations(history_df).select(
        "phone_number",
        F.col("import_month").alias(month_col),
        F.struct(*columns).alias("_registration"),
    )
    as_of_window = Window.partitionBy("phone_number").orderBy(
        month_col, F.isnull("_registration")
    )
    return (
        monthly_df.unionByName(registrations_df, allowMissingColumns=True)
        .withColumn(
            "_in_force", F.last("_registration", ignorenulls=True).over(as_of_window)
        )
        .filter("_registration is null")
        .select(*monthly_df.columns, "_in_force.*")
    )


def _get_latest_rows(
    history_df: DataFrame,
    keys: Sequence[str],
    aggregates: dict[str, Column],
    order_by: Sequence[str] = PRECEDENCE_COLUMNS,
) -> DataFrame:
    latest_row = F.max(F.struct(*order_by)).alias("greatest")
    grouped = history_df.filter(is_valid_month("import_month")).groupBy(*keys)
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return grouped.agg(latest_row, *agg_exprs).select(
        "phone_number", "greatest.*", *aggregates
    )
