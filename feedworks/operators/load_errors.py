"""Parsing and aggregation of load errors in run logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.operators.ranking import with_row_number

ERROR_TYPE_LENGTH = 20

# Message template for rows that a load rejected because a value was too long.
OVERFLOW_MESSAGE = (
    "Fail to upload data {file_name} from {row_from} to {row_to} with error: "
    'value too large for column "{column_name}" (actual: {actual_length}, maximum: {max_length})'
)
_OVERFLOW_PATTERN = (
    r"(?s)\A>Fail to upload data (.+?) from (\d{1,18}) to (\d{1,18}) with error: "
    r".*?value too large for column (.+?) \(actual: (\d{1,18}), maximum: (\d{1,18})\)"
)


def count_errors_by_type(errors: DataFrame) -> DataFrame:
    """Count errors and distinct logs per ``error_type``, a fixed-length prefix of the message."""
    error_type = F.substring("detail", 1, ERROR_TYPE_LENGTH).alias("error_type")
    return errors.groupBy(error_type).agg(
        F.count("*").alias("errors"), F.count_distinct("log_name").alias("logs")
    )


def parse_overflow_errors(errors: DataFrame) -> DataFrame:
    """Filter to "value too large" errors and extract their file, inclusive row range, column and lengths."""
    file_name, row_from, row_to, column_name, actual_length, max_length = (
        F.regexp_extract("detail", _OVERFLOW_PATTERN, group) for group in range(1, 7)
    )
    return errors.filter(F.regexp_like("detail", F.lit(_OVERFLOW_PATTERN))).select(
        "log_name",
        "line_no",
        file_name.alias("file_name"),
        row_from.try_cast("bigint").alias("row_from"),
        row_to.try_cast("bigint").alias("row_to"),
        F.replace(column_name, F.lit('"')).alias("column_name"),
        actual_length.try_cast("bigint").alias("actual_length"),
        max_length.try_cast("bigint").alias("max_length"),
    )


def get_max_lengths_by_column(overflow_errors: DataFrame) -> DataFrame:
    """Return the maximum rejected and allowed lengths per column in :func:`parse_overflow_errors` output.

    The rejected length is the size that the column must be widened to.
    """
    return overflow_errors.groupBy("column_name").agg(
        F.max("actual_length").alias("actual_length"),
        F.max("max_length").alias("max_length"),
        F.count("*").alias("errors"),
        F.count_distinct("file_name").alias("files"),
    )


def get_replay_ranges(overflow_errors: DataFrame) -> DataFrame:
    """Return the distinct row ranges in :func:`parse_overflow_errors` output, numbered per file, with error counts."""
    ranges = overflow_errors.groupBy("file_name", "row_from", "row_to").agg(
        F.count("*").alias("reports")
    )
    numbered = with_row_number(
        ranges, ["file_name"], ["row_from", "row_to"], "range_no"
    )
    return numbered.select("file_name", "row_from", "row_to", "range_no", "reports")
