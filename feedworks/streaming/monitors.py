"""Streaming monitors for loader error rates and drift in a billing measure.

State is only one row of counters per hour or month, so the full report is overwritten after each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedworks.operators.billing import filter_valid_month_bills
from feedworks.operators.drift import (
    count_per_bin,
    assign_bin,
    quantile_edges,
    stability_index,
)
from feedworks.operators.quantiles import unpivot_measures
from feedworks.schemas import TableSpec
from feedworks.sinks.warehouse import Warehouse
from feedworks.sources.run_log import parse_log_entries

STATE_PARTITIONS = 4

ERROR_RATES = TableSpec.declare(
    "error_rates",
    {
        "hour_start": "timestamp",
        "entries": "bigint",
        "errors": "bigint",
        "criticals": "bigint",
        "error_rate": "double",
    },
)
MONTHLY_STABILITY = TableSpec.declare(
    "monthly_stability",
    {"issue_month": "varchar(6)", "value_count": "bigint", "psi": "double"},
)


def monitor_error_rates(
    log_lines_df: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain the ``error_rates`` table with hourly counts of log entries, errors and critical errors."""
    hour_start = F.expr(
        "timestampadd(hour, hour(logged_at), cast(date(logged_at) as timestamp_ntz))"
    )
    hourly_df = (
        parse_log_entries(log_lines_df)
        .filter("logged_at is not null")
        .groupBy(hour_start.alias("hour_start"))
        .agg(
            F.count("*").alias("entries"),
            F.expr("count_if(level = 'ERROR') as errors"),
            F.expr("count_if(level = 'CRITICAL') as criticals"),
        )
    )
    return _publish(
        hourly_df.selectExpr("*", "errors / entries as error_rate"),
        warehouse,
        ERROR_RATES,
    )


def monitor_drift(
    bills_df: DataFrame, baseline_df: DataFrame, measure: str, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain the ``monthly_stability`` table with the monthly PSI of ``measure``, binned by the baseline's deciles."""
    expected_df = unpivot_measures(baseline_df, [measure])
    deciles = quantile_edges(expected_df, ["measure"]).first()
    edges = F.lit(deciles.edges if deciles else None).cast("array<double>")

    def add_bin_columns(df: DataFrame) -> DataFrame:
        return df.withColumn("edges", edges).withColumn("bin", assign_bin())

    expected_size, expected_counts = (
        add_bin_columns(expected_df).agg(F.count("*"), count_per_bin()).first()
    )
    monthly_df = (
        add_bin_columns(
            unpivot_measures(
                filter_valid_month_bills(bills_df), [measure], ["issue_month"]
            )
        )
        .groupBy("issue_month")
        .agg(F.count("*").alias("value_count"), count_per_bin().alias("counts"))
        .withColumns(
            {
                "expected_size": F.lit(expected_size),
                "expected_counts": F.lit(expected_counts),
            }
        )
        .withColumn(
            "psi",
            stability_index(
                "expected_counts", "expected_size", "counts", "value_count"
            ),
        )
    )
    return _publish(monthly_df, warehouse, MONTHLY_STABILITY)


def _publish(
    report_df: DataFrame, warehouse: Warehouse, table: TableSpec
) -> DataStreamWriter:
    warehouse.create(table)
    writer = report_df.writeStream.outputMode("complete")
    return writer.foreachBatch(
        lambda batch_df, _batch_id: warehouse.replace(table, batch_df.hint("rebalance"))
    )
