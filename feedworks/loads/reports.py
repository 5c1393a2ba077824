"""Summary reports on loaded data, computed directly from the warehouse tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.frames import union_by_name, broadcast_or_checkpoint
from feedworks.functions.numbers import finite_or_null
from feedworks.loads.checking import ORIGIN_COLUMNS
from feedworks.loads.ledger import LEDGER
from feedworks.loads.maintenance import BILL_KEY
from feedworks.loads.targets import QUARANTINE
from feedworks.schemas import BILLS, SUBSCRIBERS, TableSpec
from feedworks.sinks.warehouse import Warehouse


def read_stored_rows(
    warehouse: Warehouse, targets: Iterable[TableSpec] = (SUBSCRIBERS, BILLS)
) -> DataFrame:
    """Union the target tables by column name, adding ``target`` and ``month`` columns."""
    return union_by_name(
        warehouse.read(spec.name).selectExpr(
            "*", f"'{spec.name}' as target", f"{spec.month_column} as month"
        )
        for spec in targets
    )


def read_stored_rows_by_feed(warehouse: Warehouse, files_df: DataFrame) -> DataFrame:
    """Filter :func:`read_stored_rows` to the files in ``files_df`` and add each row's ``feed``."""
    return read_stored_rows(warehouse).join(
        broadcast_or_checkpoint(files_df.select("file_id", "feed")), "file_id"
    )


def summarize_file_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the status and the row, phone number and reject counts of each file this loader recorded in the ledger."""
    entries_df = warehouse.read(LEDGER.name).filter("file_id is not null")
    files_df = entries_df.selectExpr("file_id", "feed", "filedir as path", "status")
    return with_stored_counts(files_df, warehouse)


def with_stored_counts(files_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the current ``rows_loaded``, distinct phone ``numbers`` and ``rows_rejected`` counts per ``file_id``."""
    loaded_counts_df = (
        read_stored_rows(warehouse)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("rows_loaded"),
            F.count_distinct("phone_number").alias("numbers"),
        )
    )
    rejected_counts_df = (
        warehouse.read(QUARANTINE.name)
        .groupBy("file_id")
        .agg(F.count("*").alias("rows_rejected"))
    )
    joined_df = files_df.join(loaded_counts_df, "file_id", "left").join(
        rejected_counts_df, "file_id", "left"
    )
    return joined_df.fillna(0, ["rows_loaded", "numbers", "rows_rejected"])


def with_origin_counts(files_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the distinct ``origins`` count per ``file_id``. It equals stored plus rejected rows, barring duplicates."""
    origins_df = union_by_name(
        df.select(*ORIGIN_COLUMNS)
        for df in (read_stored_rows(warehouse), warehouse.read(QUARANTINE.name))
    )
    origin_counts_df = origins_df.groupBy("file_id").agg(
        F.count_distinct("row_no").alias("origins")
    )
    return files_df.join(origin_counts_df, "file_id", "left").fillna(0, ["origins"])


def summarize_monthly_ingestion(warehouse: Warehouse) -> DataFrame:
    """Summarize stored rows per feed and month. ``row_count`` equals ``origins`` unless a row was loaded twice."""
    return (
        read_stored_rows_by_feed(warehouse, warehouse.read(LEDGER.name))
        .groupBy("feed", "month")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("file_id", "row_no").alias("origins"),
            F.count_distinct("phone_number").alias("numbers"),
            F.count_distinct("province").alias("provinces"),
            F.sum("bill_total").alias("bill_total"),
        )
    )


def summarize_table_growth(warehouse: Warehouse) -> DataFrame:
    """Count pre-existing rows, rows added by loads and distinct phone numbers per target, carrier and month."""
    return (
        read_stored_rows(warehouse)
        .groupBy("target", "carrier", "month")
        .agg(
            F.count_if(F.isnull("file_id")).alias("rows_before"),
            F.count("file_id").alias("rows_added"),
            F.count_distinct("phone_number").alias("numbers"),
        )
    )


def count_subscribers(subscribers_df: DataFrame) -> DataFrame:
    """Count rows, distinct phone numbers and rows with an ID per carrier, line type and pay type."""
    return subscribers_df.groupBy("carrier", "sub_type", "pay_type").agg(
        F.count("*").alias("subscribers"),
        F.count_distinct("phone_number").alias("numbers"),
        F.count("idcard").alias("with_id"),
    )


def classify_correction_outcomes(
    merged_df: DataFrame, original_df: DataFrame, files_df: DataFrame
) -> DataFrame:
    """Classify each billing key in ``merged_df`` as kept, replaced or inserted relative to ``original_df``."""
    final_df = merged_df.join(
        broadcast_or_checkpoint(files_df.select("file_id", "path")), "file_id", "left"
    ).select(
        *BILL_KEY,
        "path",
        finite_or_null("bill_total").alias("bill_total"),
        F.lit(True).alias("is_final"),
    )
    action_sql = "case when max(path) is null then 'kept' when bool_and(is_final) then 'inserted' else 'replaced' end"
    return (
        final_df.unionByName(
            original_df.selectExpr(*BILL_KEY, "false as is_final"),
            allowMissingColumns=True,
        )
        .groupBy(*BILL_KEY)
        .agg(
            F.expr(action_sql).alias("action"),
            F.max("path").alias("path"),
            F.count_if("is_final").alias("row_count"),
            F.sum("bill_total").alias("bill_total"),
        )
    )
