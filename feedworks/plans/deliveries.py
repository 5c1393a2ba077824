"""Queries that inspect delivered files without loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks import filesystem
from feedworks.functions.dates import quarter_of
from feedworks.loads.carriers import FILE_FEEDS
from feedworks.loads.layouts import validate_listing
from feedworks.loads.ledger import (
    FIX_LOG,
    PENDING_FILES_TABLE,
    RUN_NEW,
    audit_ledger,
    find_pending_deliveries,
)
from feedworks.plans.logs import extract_load_errors
from feedworks.sinks.warehouse import Warehouse
from feedworks.sources.deliveries import StoredLines
from feedworks.sources.tables import read_table


def validate_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each file's header is a subset or superset of its feed's expected fields."""
    validated = validate_listing(
        StoredLines.read(spark, data_dir).listing, FILE_FEEDS
    ).filter("accepted is not null")
    return validated.select(
        "file_id", "feed", "missing_fields", "unknown_fields", "accepted"
    )


def file_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each file's month, plus quarter and pay type for bills, from a constant, the listing or the file path."""
    return validate_listing(
        StoredLines.read(spark, data_dir).listing, FILE_FEEDS
    ).select(
        "file_id",
        "feed",
        F.coalesce("import_month", "issue_month").alias("month"),
        quarter_of("issue_month").alias("quarter"),
        "pay_type",
    )


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the pending deliveries for both the normal and repair run modes."""
    has_ledger = filesystem.exists(spark, f"{data_dir}/load_ledger.parquet")
    ledger = read_table(spark, data_dir, "load_ledger") if has_ledger else None
    listing = read_table(spark, data_dir, "feed_files")
    warehouse = Warehouse.scratch(spark, "pending")
    warehouse.replace(
        PENDING_FILES_TABLE,
        find_pending_deliveries(listing, ledger, [RUN_NEW, FIX_LOG]),
    )
    return warehouse.read(PENDING_FILES_TABLE.name)


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the file listing, ledger and run logs to find deliveries marked as loaded despite failed rows."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("feed_files", "feed_lines", "load_ledger")
    )
    return audit_ledger(*tables, extract_load_errors(spark, data_dir))
