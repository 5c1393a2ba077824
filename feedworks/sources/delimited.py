"""Parse delimited lines with varying field counts and per-file headers.

Spark's CSV reader is unsuitable for these feeds: it requires the same header in all files, and it cannot both pad short
lines and reject long ones. Quotes and backslashes are treated as literal characters, and all values remain strings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions.text import string_array_literal


def split_fields(line: Column | str, separator: Column) -> Column:
    """Split a line into fields, keeping empty ones. ``separator`` must be a single punctuation character."""
    return F.split(line, F.concat(F.lit("\\"), separator))


def parse_header_names(header: Column | str, separator: Column) -> Column:
    """Split a header into lowercase field names."""
    return split_fields(F.lower(header), separator)


def parse_field_value(field: Column) -> Column:
    """Return the field's value, or null if it is empty or exactly ``NA``."""
    return F.when(~field.isin("", "NA"), field)


def validate_header(
    header_names: Column | str, expected_names: Sequence[str]
) -> dict[str, Column]:
    """Count missing and unknown fields. A header is ``accepted`` if it is a subset or superset of the expected one."""
    expected_array = string_array_literal(expected_names)
    missing_count = F.size(F.array_except(expected_array, header_names))
    unknown_count = F.size(F.array_except(header_names, expected_array))
    return {
        "missing_fields": missing_count,
        "unknown_fields": unknown_count,
        "accepted": F.least(missing_count, unknown_count) == 0,
    }


def explode_fields(
    lines_df: DataFrame, separator: Column, id_columns: Sequence[str]
) -> DataFrame:
    """Explode each ``line`` into one row per ``header`` field: ``*id_columns, field_no, field_name, value``.

    Short lines are padded with nulls. Empty lines and lines with more fields than the header are skipped. This view is
    meant for manual inspection: invalid UTF-8 appears as replacement characters, whereas a load quarantines it.
    """
    split_df = lines_df.filter("line != ''").select(
        *id_columns,
        parse_header_names("header", separator).alias("names"),
        split_fields("line", separator).alias("fields"),
    )
    name_value_pairs = F.expr(
        "if(size(fields) <= size(names), arrays_zip(names, fields), null)"
    )
    return split_df.select(
        *id_columns, F.posexplode(name_value_pairs).alias("place", "pair")
    ).select(
        *id_columns,
        F.expr("place + 1").alias("field_no"),
        F.col("pair.names").alias("field_name"),
        parse_field_value(F.col("pair.fields")).alias("value"),
    )
