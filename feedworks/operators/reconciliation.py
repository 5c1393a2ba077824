"""Reconcile bills against registrations by carrier and phone number."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.frames import union_by_name
from feedworks.functions.numbers import finite_or_null
from feedworks.sinks.keyed import aggregate_by_key

SUBSCRIPTION_KEY = ("carrier", "phone_number")
COMPARED_COLUMNS = ("dob", "province")


def reconcile(subscribers_df: DataFrame, bills_df: DataFrame) -> DataFrame:
    """Reconcile two tables keyed by :data:`SUBSCRIPTION_KEY` into one row per key, including null carriers.

    ``status`` is ``matched``, ``unbilled``, ``other_carrier`` if the billed number is registered only with other
    carriers, or ``unregistered``. Each ``<column>_conflicts`` counts the bills whose non-null value matches no
    registration for the key; it is null if no registration has a value for that column.
    """
    totals_df = union_by_name(
        _aggregate_subscription_totals(subscribers_df, bills_df, hot)
        for hot in (False, True)
    )
    status = (
        F.when(F.col("bills") == 0, "unbilled")
        .when(F.col("registrations") > 0, "matched")
        .when(
            F.sum("registrations").over(Window.partitionBy("phone_number")) > 0,
            "other_carrier",
        )
        .otherwise("unregistered")
    )
    return totals_df.select(
        *SUBSCRIPTION_KEY,
        status.alias("status"),
        *totals_df.drop(*SUBSCRIPTION_KEY).columns,
    )


def _aggregate_subscription_totals(
    subscribers_df: DataFrame, bills_df: DataFrame, hot: bool
) -> DataFrame:
    """Aggregate a union rather than a join, so that null carriers match and regular buckets need no shuffle."""
    group_cols = [*SUBSCRIPTION_KEY, *COMPARED_COLUMNS]
    bill_total = F.sum(finite_or_null("bill_total")).alias("bill_total")
    combined_df = union_by_name(
        [
            aggregate_by_key(
                subscribers_df, group_cols, hot, F.count("*").alias("registrations")
            ),
            aggregate_by_key(
                bills_df, group_cols, hot, F.count("*").alias("bills"), bill_total
            ),
        ]
    )
    map_entries = ", ".join(
        f"'{column}', string({column})" for column in COMPARED_COLUMNS
    )
    value_totals_df = (
        combined_df.selectExpr("*", f"explode(map({map_entries})) as (detail, value)")
        .groupBy(*SUBSCRIPTION_KEY, "detail", "value")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("registrations", "bills", "bill_total")
            )
        )
    )
    dedup_filter = f"filter (where detail = '{COMPARED_COLUMNS[0]}')"
    agg_exprs = [
        f"coalesce(sum({name}) {dedup_filter}, 0) as {name}"
        for name in ("registrations", "bills")
    ]
    agg_exprs.append(f"sum(bill_total) {dedup_filter} as bill_total")
    for column in COMPARED_COLUMNS:
        non_null_filter = f"filter (where detail = '{column}' and value is not null)"
        conflict_count = f"sum(nvl2(registrations, 0, bills)) {non_null_filter}"
        agg_exprs.append(
            f"if(count(registrations) {non_null_filter} > 0, {conflict_count}, null) as {column}_conflicts"
        )
    return value_totals_df.groupBy(*SUBSCRIPTION_KEY).agg(*map(F.expr, agg_exprs))
