"""Read and parse run logs with entries in the format ``time|logger|module|level|>message``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.frames import materialize, broadcast_or_checkpoint
from feedworks.functions.dates import parse_log_timestamp
from feedworks.sources.listing import list_files
from feedworks.sources.text import member_key, read_listed_text

_TEXT_FIELDS = ("logger", "module", "level", "detail")


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a log file, or all logs in a folder regardless of file name, as ``log_name, line_no, line`` rows.

    Logs may be gz- or bz2-compressed. Lines that are not valid UTF-8 are decoded as Latin-1.
    """
    compression = F.regexp_extract("path", r"\.(gz|bz2)\z", 1).alias("format")
    files_df = materialize(
        list_files(spark, path).select("path", "location", compression, member_key())
    )
    decoded_line = F.expr(
        "coalesce(try_validate_utf8(line), decode(binary(line), 'ISO-8859-1')) as line"
    )
    lines_df = read_listed_text(files_df).join(
        broadcast_or_checkpoint(files_df), "_member"
    )
    return lines_df.select(F.col("path").alias("log_name"), "line_no", decoded_line)


def parse_log_entries(lines_df: DataFrame) -> DataFrame:
    """Parse lines that have all five fields into columns. ``logged_at`` is null if the timestamp cannot be parsed."""
    return (
        lines_df.withColumn("fields", F.split("line", r"\|", 5))
        .filter("size(fields) = 5")
        .select(
            "log_name",
            "line_no",
            parse_log_timestamp(F.get("fields", 0)).alias("logged_at"),
            *(
                F.get("fields", index).alias(name)
                for index, name in enumerate(_TEXT_FIELDS, start=1)
            ),
        )
    )


def parse_error_entries(lines_df: DataFrame) -> DataFrame:
    """Parse only the entries whose level is exactly ``ERROR``."""
    return (
        parse_log_entries(lines_df.filter(F.contains("line", F.lit("|ERROR|"))))
        .filter("level = 'ERROR'")
        .drop("level")
    )
