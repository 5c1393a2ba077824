"""Track loaded deliveries in the ledger, find pending ones, and audit the ledger for completeness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.frames import union_by_name, broadcast_or_checkpoint
from feedworks.operators.ranges import RowRanges
from feedworks.schemas import TableSpec
from feedworks.sinks.warehouse import Warehouse

RUN_NEW = "run_new"
FIX_LOG = "fix_log"

LEDGER = TableSpec.declare(
    "load_ledger",
    {
        "filedir": "string",
        "process_datetime": "timestamp",
        "feed": "string",
        "file_id": "bigint",
        "file_name": "string",
        "status": "string",
        "rows_loaded": "bigint",
        "rows_rejected": "bigint",
        "version": "bigint",
    },
)

PENDING_FILES_TABLE = TableSpec.declare(
    "pending_files",
    {"mode": "string", "path": "string", "files": "bigint", "landed_at": "timestamp"},
)

# File metadata that a listing may provide without opening the file.
_VERSION_COLUMNS = ("location", "file_id", "size_bytes", "landed_at")


def import_ledger(warehouse: Warehouse, entries_df: DataFrame) -> None:
    """Take over ``filedir, process_datetime`` entries that another loader wrote."""
    missing_columns = {
        f.name: F.lit(None).cast(f.data_type)
        for f in LEDGER.fields
        if f.name not in entries_df.columns
    }
    warehouse.append(LEDGER, entries_df.withColumns(missing_columns))


def with_version(listing_df: DataFrame) -> DataFrame:
    """Add each delivery's ``version``, a hash that changes with the size or timestamp of any file listed for its path."""
    metadata_hash = F.xxhash64(
        *(name for name in _VERSION_COLUMNS if name in listing_df.columns)
    )
    return listing_df.withColumn(
        "version", F.bit_xor(metadata_hash).over(Window.partitionBy("feed", "path"))
    )


def filter_unrecorded_files(
    listing_df: DataFrame, ledger_df: DataFrame | None, by_version: bool = False
) -> DataFrame:
    """Return the listed rows whose ``path`` exactly matches no ledger ``filedir``, or all rows if there is no ledger.

    An entry with a non-null feed matches only that feed, because one archive can contain files from several feeds. With
    ``by_version``, an entry with a non-null version likewise matches only that version of a :func:`with_version` listing.
    """
    if ledger_df is None:
        return listing_df
    optional_keys = [
        name
        for name in (["feed", "version"] if by_version else ["feed"])
        if name in ledger_df.columns
    ]
    entries_df = ledger_df.selectExpr(
        "filedir", *(f"{name} as recorded_{name}" for name in optional_keys)
    )
    join_conditions = [
        "path = filedir",
        *(f"coalesce({name} = recorded_{name}, true)" for name in optional_keys),
    ]
    return listing_df.join(
        entries_df, F.expr(" and ".join(join_conditions)), "left_anti"
    )


def find_pending_deliveries(
    listing_df: DataFrame,
    ledger_df: DataFrame | None,
    modes: Sequence[str] = (RUN_NEW,),
) -> DataFrame:
    """Return the candidate paths for each run ``mode``. A repair run (``fix_log``) ignores the ledger."""
    candidates_by_mode = {
        RUN_NEW: filter_unrecorded_files(listing_df, ledger_df),
        FIX_LOG: listing_df,
    }
    candidates_df = union_by_name(
        candidates_by_mode[mode].withColumn("mode", F.lit(mode)) for mode in modes
    )
    return candidates_df.groupBy("mode", "path").agg(
        F.count("*").alias("files"), F.min("landed_at").alias("landed_at")
    )


def audit_ledger(
    files_df: DataFrame,
    lines_df: DataFrame,
    ledger_df: DataFrame,
    failed_ranges_df: DataFrame,
) -> DataFrame:
    """Return counts and a ``state`` (unlisted, pending, incomplete or complete) for each listed or recorded path.

    A path is incomplete if it is recorded in the ledger but some of its lines fall within ``failed_ranges_df``.
    """
    file_names_df = broadcast_or_checkpoint(files_df.select("file_id", "file_name"))
    failed_lines_df = RowRanges(failed_ranges_df, "file_name").select(
        lines_df.select("file_id", "row_no").join(file_names_df, "file_id")
    )
    file_counts_df = (
        files_df.select("file_id", "path")
        .join(
            lines_df.groupBy("file_id").agg(F.count("*").alias("line_count")),
            "file_id",
            "left",
        )
        .join(
            failed_lines_df.groupBy("file_id").agg(F.count("*").alias("failed_lines")),
            "file_id",
            "left",
        )
    )
    state_sql = """case when files = 0 then 'unlisted' when ledger_rows = 0 then 'pending'
                    when failed_lines > 0 then 'incomplete' else 'complete' end"""
    return (
        file_counts_df.unionByName(
            ledger_df.selectExpr("filedir as path", "process_datetime"),
            allowMissingColumns=True,
        )
        .groupBy("path")
        .agg(
            F.count("file_id").alias("files"),
            F.zeroifnull(F.sum("line_count")).alias("line_count"),
            F.count_if(F.isnull("file_id")).alias("ledger_rows"),
            F.max("process_datetime").alias("last_processed"),
            F.zeroifnull(F.sum("failed_lines")).alias("failed_lines"),
        )
        .withColumn("state", F.expr(state_sql))
    )
