"""Stateful streaming jobs that track phone numbers across subscriber rows and collected records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedworks import filesystem
from feedworks.frames import filter_without_pushdown, union_by_name
from feedworks.loads.maintenance import (
    create_merge_tables,
    build_current_table_spec,
    upsert_greatest,
)
from feedworks.operators.phones import UNKNOWN, with_phone
from feedworks.operators.registrations import get_current_registrations
from feedworks.sinks.warehouse import Warehouse, isolated_write_options
from feedworks.sources.lookups import Prefixes

UNKNOWN_NUMBER = "msisdn string, sub_type string"


def track_registrations(
    subscribers_df: DataFrame, warehouse: Warehouse, buckets: int
) -> DataStreamWriter:
    """Maintain the ``current_subscribers`` table with each number's highest-ranked row and its ``rows_seen`` count.

    Each micro-batch upserts the new state of the numbers it updated. State increases monotonically in the merge
    ordering, so replaying a micro-batch is idempotent.
    """
    table = build_current_table_spec(buckets, {"rows_seen": "bigint"})
    create_merge_tables(warehouse, table)
    writer = get_current_registrations(
        subscribers_df, rows_seen=F.count("*")
    ).writeStream.outputMode("update")
    return writer.foreachBatch(
        lambda updates_df, _batch_id: upsert_greatest(warehouse, table, updates_df)
    )


def track_unknown_numbers(
    records_df: DataFrame, directory_df: DataFrame, prefixes: Prefixes, folder: str
) -> DataStreamWriter:
    """Append each valid number missing from the carrier directory to a Parquet table in ``folder``, exactly once.

    State holds one row per number. The directory is loaded into state as a second stream, entirely in the first
    micro-batch, and is never reread, even after a restart. Use :func:`add_to_directory` to add later entries.
    """
    spark = records_df.sparkSession
    directory_path = _directory_folder(folder)
    if not filesystem.exists(spark, f"{directory_path}/_SUCCESS"):
        add_to_directory(directory_df, prefixes, folder)
    known_df = spark.readStream.schema("msisdn string").parquet(
        filesystem.escape_glob(directory_path)
    )
    numbers_df = with_phone(
        records_df, "phone", prefixes, number="msisdn", line_type="sub_type"
    )
    valid_df = filter_without_pushdown(
        numbers_df.select("msisdn", "sub_type"), F.col("sub_type") != UNKNOWN
    )
    # In a stream, current_timestamp() is the micro-batch timestamp, even on replay. A number is therefore new if all its
    # events share one timestamp, and a directory entry excludes it regardless of row order within the micro-batch.
    events_df = union_by_name([valid_df, known_df]).withColumn(
        "seen_at", F.current_timestamp()
    )
    updates_df = events_df.groupBy("msisdn").agg(
        F.max("sub_type").alias("sub_type"),
        F.expr(
            "bool_and(sub_type is not null) and min(seen_at) = max(seen_at) as is_new"
        ),
    )
    writer = updates_df.filter("is_new").drop("is_new").writeStream.outputMode("update")
    return writer.foreachBatch(
        lambda numbers, batch_id: _append_once(numbers, batch_id, folder)
    )


def add_to_directory(entries_df: DataFrame, prefixes: Prefixes, folder: str) -> None:
    """Add ``msisdn`` values for the unknown-numbers job in ``folder`` to exclude, whether or not it is running."""
    known_df = (
        with_phone(entries_df, "msisdn", prefixes, number="msisdn")
        .select("msisdn")
        .distinct()
    )
    known_df.write.options(**isolated_write_options()).parquet(
        _directory_folder(folder), mode="append"
    )


def _directory_folder(folder: str) -> str:
    return f"{folder.rstrip('/')}.directory"


def _append_once(numbers: DataFrame, batch_id: int, folder: str) -> None:
    """Append a micro-batch idempotently. Only a replay can write duplicates, so existing output is read only on replay."""
    spark = numbers.sparkSession
    start_marker = f"{folder}/_begun/{batch_id}"
    if filesystem.exists(spark, start_marker):
        existing_df = spark.read.schema(UNKNOWN_NUMBER).parquet(
            filesystem.escape_glob(folder)
        )
        numbers = numbers.join(existing_df, "msisdn", "left_anti")
    filesystem.make_directory(spark, start_marker)
    numbers.write.options(**isolated_write_options()).parquet(folder, mode="append")
