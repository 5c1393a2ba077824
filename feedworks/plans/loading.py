"""Queries that load and replay feeds. Each load writes to a new warehouse in the shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.filesystem import qualified
from feedworks.frames import materialize, repartition_small_scan, union_by_name
from feedworks.functions.text import title_case
from feedworks.functions.tokens import Cipher
from feedworks.loads import reports
from feedworks.loads.carriers import (
    BILL_BETA,
    BILL_GAMMA,
    FILE_FEEDS,
    INFO_ALPHA,
    INFO_BETA,
    INFO_GAMMA,
)
from feedworks.loads.checking import ORIGIN_COLUMNS, Checker, accepted
from feedworks.loads.feed import Feed
from feedworks.loads.jobs import Configuration, run_job
from feedworks.loads.layouts import get_table_layout, with_layout
from feedworks.loads.maintenance import merge_corrections
from feedworks.loads.targets import QUARANTINE, append_rows
from feedworks.operators.conformance import VERDICT_COLUMNS
from feedworks.operators.phones import with_phone
from feedworks.plans.defaults import SAMPLE_KEY
from feedworks.plans.deliveries import ledger_audit
from feedworks.plans.inputs import create_loader
from feedworks.plans.logs import extract_load_errors
from feedworks.schemas import BILLS, SUBSCRIBERS, TableSpec
from feedworks.sinks.warehouse import Warehouse
from feedworks.sources.deliveries import StoredLines
from feedworks.sources.lookups import Lookups
from feedworks.sources.tables import read_table
from feedworks.workspace import checkpoint


def subscriber_mix(
    spark: SparkSession, data_dir: str, key: str = SAMPLE_KEY
) -> DataFrame:
    """Count subscribers and distinct phone numbers in the three raw feeds by carrier, line type and pay type."""
    return reports.count_subscribers(union_feeds(spark, data_dir, key))


def union_feeds(spark: SparkSession, data_dir: str, key: str = SAMPLE_KEY) -> DataFrame:
    """Union the valid rows of the three subscriber feeds in the target schema, without writing them."""
    lookups = Lookups(spark, data_dir)
    cipher = Cipher(spark, key)
    deliveries = StoredLines.read(spark, data_dir)
    dump = read_table(spark, data_dir, "subscriber_dump")
    layout = get_table_layout(dump, "row_id", "table:subscriber_dump", INFO_BETA)
    validated_dfs = [
        Checker(INFO_BETA, lookups, cipher).check_table(
            repartition_small_scan(dump, "row_id"), "row_id", layout
        )
    ]
    for feed in (INFO_ALPHA, INFO_GAMMA):
        files = with_layout(deliveries.listing.filter(F.col("feed") == feed.name), feed)
        validated_dfs.append(
            Checker(feed, lookups, cipher).check_lines(
                deliveries.lines(files.filter("refusal is null"))
            )
        )
    return accepted(union_by_name(validated_dfs)).selectExpr(*SUBSCRIBERS.columns)


def load_subscribers_beta(
    spark: SparkSession, data_dir: str, key: str = SAMPLE_KEY
) -> DataFrame:
    """Load Beta's encrypted source table from the catalog and return the stored rows."""
    loader = create_loader(spark, data_dir, [INFO_BETA], key)
    source_table = _register_table(loader.warehouse, data_dir, "subscriber_dump")
    loader.load_table(
        INFO_BETA.name, "table:subscriber_dump", spark.table(source_table), "row_id"
    )
    return loader.warehouse.read(SUBSCRIBERS.name).selectExpr(
        "row_no as row_id", *SUBSCRIBERS.columns
    )


def custom_feed(spark: SparkSession, data_dir: str, key: str = SAMPLE_KEY) -> DataFrame:
    """Load the collected records through a custom feed, defined inline with its own cleaning function."""

    def clean_records(df: DataFrame, lookups: Lookups) -> DataFrame:
        initials = F.array_join(
            F.regexp_extract_all("fullname", F.lit("([^ ])[^ ]*")), ""
        )
        formatted = df.withColumn("fullname", title_case("fullname")).withColumn(
            "initials", initials
        )
        return with_phone(
            formatted, "phone_number", lookups.prefixes, strict="phone_number"
        )

    columns = {
        "record_id": "bigint",
        "phone_number": "string not null",
        "fullname": "varchar(60)",
        "initials": "string",
        "source": "string",
    }
    feed = Feed(
        name="collected",
        target=TableSpec.declare("collected_people", columns),
        fields={
            "record_id": "record_id",
            "phone_number": "phone",
            "fullname": "fullname",
        },
        clean=clean_records,
        constants={"source": "COLLECTED"},
    )
    loader = create_loader(spark, data_dir, [feed], key)
    loader.load_table(
        feed.name,
        "table:person_records",
        read_table(spark, data_dir, "person_records"),
        "record_id",
    )
    return loader.warehouse.read(feed.target.name).select(*columns)


def run_configured_feeds(
    spark: SparkSession, data_dir: str, key: str = SAMPLE_KEY
) -> DataFrame:
    """Run all five feed jobs by name against copies of the existing tables, and report table growth per month."""
    warehouse = Warehouse.scratch(spark, "configured")
    append_rows(
        warehouse, SUBSCRIBERS, read_table(spark, data_dir, "subscriber_history")
    )
    append_rows(warehouse, BILLS, read_table(spark, data_dir, "bill_history"))
    files = {"unpacked": data_dir}
    dump = {"table": _register_table(warehouse, data_dir, "subscriber_dump")}
    config = Configuration.parse(
        {
            "warehouse": {
                "database": warehouse.database,
                "location": warehouse.location,
                "lookups": data_dir,
                "logs": f"{warehouse.location}/logs",
            },
            "tables": {
                spec.name: {
                    "columns": {f.name: f.declaration for f in spec.fields},
                    "month_column": spec.month_column,
                }
                for spec in (SUBSCRIBERS, BILLS)
            },
            "jobs": {
                "subscribers_alpha": {
                    "feed": "info_alpha",
                    "source": files,
                    "target": "telco_info",
                    "month": "202107",
                },
                "subscribers_beta": {
                    "feed": "info_beta",
                    "source": dump,
                    "target": "telco_info",
                },
                "subscribers_gamma": {
                    "feed": "info_gamma",
                    "source": files,
                    "target": "telco_info",
                },
                "bills_beta": {
                    "feed": "bill_beta",
                    "source": files,
                    "target": "telco_bill",
                },
                "bills_gamma": {
                    "feed": "bill_gamma",
                    "source": files,
                    "target": "telco_bill",
                },
            },
        }
    )
    for job_name in config.jobs:
        run_job(spark, config, job_name, key=key)
    return reports.summarize_table_growth(warehouse)


def quarantine_rejects(
    spark: SparkSession, data_dir: str, key: str = SAMPLE_KEY
) -> DataFrame:
    """Load the four file feeds and return the quarantined lines with their origin and rejection reason."""
    loader = create_loader(spark, data_dir, FILE_FEEDS, key)
    loader.load_files(StoredLines.read(spark, data_dir))
    return loader.warehouse.read(QUARANTINE.name).select(
        *ORIGIN_COLUMNS, "feed", *VERDICT_COLUMNS
    )


def replay_quarantine(
    spark: SparkSession, data_dir: str, key: str = SAMPLE_KEY
) -> DataFrame:
    """Load the file feeds, replay the quarantined rows with doubled length limits, and report each row's outcome."""
    loader = create_loader(spark, data_dir, FILE_FEEDS, key)
    warehouse = loader.warehouse
    loader.load_files(StoredLines.read(spark, data_dir))
    rejected = checkpoint(
        warehouse.read(QUARANTINE.name).selectExpr(
            *ORIGIN_COLUMNS, "feed", "reason as first_reason"
        )
    )
    loader.with_feeds(feed.widened(2) for feed in FILE_FEEDS).replay_quarantine()
    still_rejected = warehouse.read(QUARANTINE.name).select(*ORIGIN_COLUMNS, "reason")
    stored = reports.read_stored_rows(warehouse).select(*ORIGIN_COLUMNS, "phone_number")
    return rejected.join(still_rejected, list(ORIGIN_COLUMNS), "left").join(
        stored, list(ORIGIN_COLUMNS), "left"
    )


def replay_failed_ranges(
    spark: SparkSession, data_dir: str, key: str = SAMPLE_KEY
) -> DataFrame:
    """Reload only the row ranges with column overflow errors in the run logs, using doubled length limits."""
    loader = create_loader(
        spark, data_dir, [feed.widened(2) for feed in FILE_FEEDS], key
    )
    deliveries = StoredLines.read(spark, data_dir)
    loader.replay_ranges(deliveries, extract_load_errors(spark, data_dir))
    stored = reports.read_stored_rows_by_feed(loader.warehouse, deliveries.files)
    return stored.select(
        *ORIGIN_COLUMNS, "feed", "month", "phone_number", "province", "bill_total"
    )


def withdraw_deliveries(
    spark: SparkSession, data_dir: str, key: str = SAMPLE_KEY
) -> DataFrame:
    """Load the file feeds, roll back deliveries the audit flags as incomplete, and compare counts before and after."""
    loader = create_loader(spark, data_dir, FILE_FEEDS, key)
    deliveries = StoredLines.read(spark, data_dir)
    loader.load_files(deliveries)
    files = deliveries.files.filter(
        F.col("feed").isin([feed.name for feed in FILE_FEEDS])
    )
    counts = reports.with_stored_counts(
        files.select("file_id", "feed", "path"), loader.warehouse
    ).drop("numbers")
    before = materialize(
        counts.withColumnsRenamed(
            {"rows_loaded": "rows_before", "rows_rejected": "rejects_before"}
        )
    )
    incomplete = materialize(
        ledger_audit(spark, data_dir)
        .filter("state = 'incomplete'")
        .select("path", "state")
    )
    loader.withdraw(incomplete)
    return reports.with_stored_counts(
        before.join(incomplete, "path", "left"), loader.warehouse
    ).selectExpr(
        "file_id",
        "feed",
        "path",
        "state is not null as withdrawn",
        "rows_before",
        "rejects_before",
        "rows_loaded as rows_after",
        "rows_rejected as rejects_after",
        "numbers as numbers_after",
    )


def merge_bill_corrections(
    spark: SparkSession, data_dir: str, key: str = SAMPLE_KEY
) -> DataFrame:
    """Upsert the bill deliveries into a copy of the billing table, keeping the latest delivery's rows for each key."""
    deliveries = StoredLines.read(spark, data_dir)
    history = read_table(spark, data_dir, "bill_history")
    staging_loader = create_loader(spark, data_dir, [BILL_BETA, BILL_GAMMA], key)
    staging_loader.load_files(deliveries)
    warehouse = Warehouse.scratch(spark, "corrected")
    append_rows(warehouse, BILLS, history)
    merge_corrections(
        warehouse, staging_loader.warehouse.read(BILLS.name), deliveries.files
    )
    return reports.classify_correction_outcomes(
        warehouse.read(BILLS.name), history, deliveries.files
    )


def _register_table(warehouse: Warehouse, data_dir: str, name: str) -> str:
    """Register a Parquet table in ``data_dir`` as an external catalog table and return its qualified name."""
    schema = read_table(warehouse.spark, data_dir, name).schema
    location = qualified(warehouse.spark, f"{data_dir}/{name}.parquet")
    warehouse.spark.catalog.createTable(
        warehouse.qualified(name), location, "parquet", schema
    )
    return warehouse.qualified(name)
