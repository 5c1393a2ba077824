"""Per-file metadata for a load: file identity, header validation result, month and field positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.frames import create_local_df, union_by_name
from feedworks.functions.dates import is_valid_month
from feedworks.functions.text import string_array_literal
from feedworks.loads.feed import Feed
from feedworks.sources.delimited import parse_header_names, validate_header

# Default expressions for file metadata columns that the listing does not provide.
_DERIVED_COLUMNS = {
    "file_id": "xxhash64(feed, path, member_no)",
    "file_name": "member",
    "configured_month": "string(null)",
    "version": "bigint(null)",
}


def with_file_metadata(files_df: DataFrame) -> DataFrame:
    """Add ``file_id, file_name, configured_month, version`` to opened files, unless the listing provides them."""
    return files_df.withColumns(
        {
            name: F.expr(expr)
            for name, expr in _DERIVED_COLUMNS.items()
            if name not in files_df.columns
        }
    )


def validate_files(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Add the header validation result, the feed's ``file_values``, and a ``refusal`` if the whole file is rejected.

    ``files_df`` must have ``header, path, file_name, configured_month``. An invalid month becomes null.
    """
    file_values = {name: rule() for name, rule in feed.file_values.items()}
    month_column = feed.target.month_column
    reject_reason = F.when(F.expr("not accepted"), "bad_header")
    if month_column in file_values:
        file_values[month_column] = F.when(
            is_valid_month(file_values[month_column]), file_values[month_column]
        )
        reject_reason = reject_reason.when(F.isnull(month_column), "bad_month")
    header_validation = validate_header(
        parse_header_names("header", F.lit(feed.separator)), feed.expected_fields
    )
    return files_df.withColumns({**header_validation, **file_values}).withColumn(
        "refusal", reject_reason
    )


def validate_listing(files_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Apply :func:`validate_files` for each feed. Files of other feeds are kept, with nulls in the added columns."""
    unmatched_df = files_df.filter(~F.col("feed").isin([feed.name for feed in feeds]))
    return union_by_name(
        [
            unmatched_df,
            *(
                validate_files(files_df.filter(F.col("feed") == feed.name), feed)
                for feed in feeds
            ),
        ]
    )


def with_layout(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Apply :func:`validate_files` and add the header's ``width`` and field positions (``places``, -1 if missing)."""
    header_names = parse_header_names("header", F.lit(feed.separator))
    positions = F.transform(
        string_array_literal(feed.loaded_fields),
        lambda name: F.array_position(header_names, name).cast("int") - 1,
    )
    return validate_files(files_df, feed).withColumns(
        {"width": F.size(header_names), "places": positions}
    )


def get_table_layout(
    source_df: DataFrame, row_id: str, source_name: str, feed: Feed
) -> DataFrame:
    """Return one :func:`with_layout` row for a source table, treating its column names as a file header."""
    header = feed.separator.join(get_table_fields(source_df, row_id, feed))
    schema = "feed string, path string, member string, member_no int, header string"
    file_df = create_local_df(
        source_df.sparkSession,
        [(feed.name, source_name, source_name, 0, header)],
        schema,
    )
    return with_layout(with_file_metadata(file_df), feed)


def get_table_fields(source_df: DataFrame, row_id: str, feed: Feed) -> list[str]:
    """Return the source table's column names, excluding ``row_id`` unless the feed expects it as a field."""
    return [
        name
        for name in source_df.columns
        if name != row_id or name.lower() in feed.expected_fields
    ]
