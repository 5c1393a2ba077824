"""Queries that analyze errors in the run logs of past loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedworks.operators import load_errors
from feedworks.sources.run_log import parse_error_entries
from feedworks.sources.tables import read_table


def scan_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the error entries of all run logs into columns."""
    return parse_error_entries(read_table(spark, data_dir, "run_log"))


def error_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count load errors by type."""
    return load_errors.count_errors_by_type(scan_run_log(spark, data_dir))


def extract_load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the file, row range, column, and actual and maximum lengths from each column overflow error."""
    return load_errors.parse_overflow_errors(scan_run_log(spark, data_dir))


def overflow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the maximum length of the rejected values per target column, so that its limit can be corrected."""
    return load_errors.get_max_lengths_by_column(extract_load_errors(spark, data_dir))


def failed_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's row ranges that failed with column overflow errors and need to be replayed."""
    return load_errors.get_replay_ranges(extract_load_errors(spark, data_dir))
