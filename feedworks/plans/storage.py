"""Create, bucket, index, compact, export and paginate the warehouse tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.frames import repartition_small_scan, union_by_name
from feedworks.functions.dates import quarter_of
from feedworks.functions.numbers import finite_or_null
from feedworks.functions.tokens import Cipher
from feedworks.loads.maintenance import write_compacted
from feedworks.loads.targets import quarter
from feedworks.operators.ranking import ALL_ROWS, paginate
from feedworks.operators.reconciliation import SUBSCRIPTION_KEY, reconcile
from feedworks.operators.verification import build_search_keys
from feedworks.plans.defaults import SAMPLE_KEY, SUBSCRIBER_INDEXES
from feedworks.schemas import BILLS, SUBSCRIBERS, TableSpec
from feedworks.session import run_concurrently
from feedworks.sinks.database import export_table
from feedworks.sinks.indexes import IndexedTable
from feedworks.sinks.keyed import (
    choose_bucket_count,
    aggregate_by_key,
    write_bucketed_tables,
)
from feedworks.sinks.warehouse import Warehouse
from feedworks.sources.database import Database
from feedworks.sources.lookups import Lookups
from feedworks.sources.sqlite import SqliteDatabase
from feedworks.sources.tables import read_table

logger = logging.getLogger(__name__)

_DIRECTORY_ORDER = ("province", "dob", "phone_number", "import_month", "fullname")


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate both tables from their specs, then describe the catalog.

    Creating an existing table and dropping a missing one are both no-ops, so setup scripts can be idempotent.
    """
    warehouse = Warehouse.scratch(spark, "catalog")
    for spec, df in _read_history_tables(spark, data_dir).items():
        warehouse.append(spec, df)
        warehouse.create(spec)
    temp_spec = TableSpec.declare("trial", {"note": "varchar(100)"})
    warehouse.create(temp_spec)
    warehouse.drop(temp_spec.name)
    warehouse.drop(temp_spec.name)
    return warehouse.describe()


def sink_keyed_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both tables bucketed by phone number, then aggregate each number's registrations and bills from them."""
    warehouse = Warehouse.scratch(spark, "keyed")
    tables = _read_history_tables(spark, data_dir)
    write_bucketed_tables(
        warehouse, tables, ["phone_number"], choose_bucket_count(tables[BILLS].count())
    )
    subscriber_aggs = F.count("*").alias("registrations"), F.max("import_month").alias(
        "last_import_month"
    )
    bill_aggs = F.count("*").alias("bills"), F.sum(finite_or_null("bill_total")).alias(
        "bill_total"
    )

    def compute_totals(hot: bool) -> DataFrame:
        subscribers_df = aggregate_by_key(
            warehouse.read(SUBSCRIBERS.name), ["phone_number"], hot, *subscriber_aggs
        )
        bills_df = aggregate_by_key(
            warehouse.read(BILLS.name), ["phone_number"], hot, *bill_aggs
        )
        return subscribers_df.join(bills_df, "phone_number", "full")

    totals_df = (
        compute_totals(hot=False)
        .unionByName(compute_totals(hot=True))
        .fillna({"registrations": 0, "bills": 0})
    )
    return totals_df.select(
        "phone_number", "registrations", "bills", "last_import_month", "bill_total"
    )


def reconcile_billed_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket both tables by carrier and phone number, then find bills with a missing or conflicting registration."""
    warehouse = Warehouse.scratch(spark, "keyed")
    tables = _read_history_tables(spark, data_dir)
    write_bucketed_tables(
        warehouse, tables, SUBSCRIPTION_KEY, choose_bucket_count(tables[BILLS].count())
    )
    return reconcile(warehouse.read(SUBSCRIBERS.name), warehouse.read(BILLS.name))


def lookup_by_indexes(
    spark: SparkSession,
    data_dir: str,
    key: str = SAMPLE_KEY,
    indexes: Mapping[str, Sequence[str]] = SUBSCRIBER_INDEXES,
) -> DataFrame:
    """Write the subscriber table once with several indexes, then look up the person records' registrations by each.

    The indexes are built on the earlier quarters. The latest quarter is then appended to simulate an incremental load.
    """
    partitioned_spec = SUBSCRIBERS.extended(
        {"quarter": "string"}, partition_by="quarter"
    )
    table = IndexedTable(Warehouse.scratch(spark, "indexed"), partitioned_spec)
    history_df = read_table(spark, data_dir, "subscriber_history").withColumn(
        "quarter", quarter(SUBSCRIBERS)
    )
    is_latest = F.col("quarter").eqNullSafe(
        history_df.agg(F.max(quarter_of("import_month"))).first()[0]
    )
    table.append(history_df.filter(~is_latest))
    table.create_indexes(indexes)
    table.append(history_df.filter(is_latest))

    records_df = read_table(spark, data_dir, "person_records")
    search_keys_df = build_search_keys(
        records_df, Lookups(spark, data_dir).prefixes, Cipher(spark, key)
    )
    matches_by_index = run_concurrently(
        spark, lambda name, _columns: table.lookup(name, search_keys_df), indexes
    )
    return union_by_name(
        df.select(F.lit(name).alias("index_name"), *SUBSCRIBERS.columns)
        for name, df in matches_by_index.items()
    )


def compact_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and rewrite the billing table by quarter, then compare row counts before and after."""
    warehouse = Warehouse.scratch(spark, "compacted")
    bills_df = read_table(spark, data_dir, "bill_history")
    write_compacted(warehouse, BILLS, bills_df)
    before_df = bills_df.groupBy(quarter(BILLS).alias("quarter")).agg(
        F.count("*").alias("rows_before")
    )
    after_df = (
        warehouse.read(BILLS.name)
        .groupBy("quarter")
        .agg(
            F.count("*").alias("rows_after"),
            F.count_distinct("phone_number").alias("numbers"),
            F.sum(finite_or_null("bill_total")).alias("bill_total"),
        )
    )
    return before_df.join(after_df, "quarter")


def export_to_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Export the billing table by carrier, then read it back from the database and aggregate it.

    Beta's bills overwrite the table, which is idempotent, and the remaining bills are appended. ``database``
    defaults to a new SQLite file in the shared directory.
    """
    database = database or SqliteDatabase.scratch(spark)
    bills_df = read_table(spark, data_dir, "bill_history")
    is_beta = F.col("carrier").eqNullSafe("Beta")
    for condition, mode in (
        (is_beta, "replace"),
        (is_beta, "replace"),
        (~is_beta, "append"),
    ):
        rejected_df = export_table(
            repartition_small_scan(bills_df.filter(condition)), BILLS, database, mode
        )
        logger.info("export in mode %s rejected %d rows", mode, rejected_df.count())
    return (
        database.read_table(spark, BILLS.name, split_by='"active_date"')
        .groupBy("carrier", "issue_month")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("phone_number").alias("numbers"),
            F.min("active_date").alias("first_active"),
            F.sum("ll_call").alias("ll_call"),
            F.sum("bill_total").alias("bill_total"),
        )
    )


def page_rows(
    spark: SparkSession, data_dir: str, offset: int = 100, limit: int = 1000
) -> DataFrame:
    """Return a page of subscribers ordered by province and birth date. A limit of -1 returns all remaining rows."""
    subscribers_df = read_table(spark, data_dir, "subscriber_history").select(
        *_DIRECTORY_ORDER
    )
    return paginate(subscribers_df, _DIRECTORY_ORDER, offset, limit)


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all subscriber rows with their position in the sort order."""
    return page_rows(spark, data_dir, 0, ALL_ROWS)


def _read_history_tables(
    spark: SparkSession, data_dir: str
) -> dict[TableSpec, DataFrame]:
    return {
        SUBSCRIBERS: read_table(spark, data_dir, "subscriber_history"),
        BILLS: read_table(spark, data_dir, "bill_history"),
    }
