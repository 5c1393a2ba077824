"""Parse dates, ``yyyyMM`` month labels and quarters. Unparseable input returns null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedworks.functions.text import regexp_extract_or_null

UNKNOWN_QUARTER = "unknown"

# Years 1678 to 2261, the range that can be exported to tools that use nanosecond timestamps.
_YEAR_PATTERN = r"(167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_LENIENT_TIME_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?"


def day_first_date(text: Column | str) -> Column:
    """Parse ``d/M/yyyy`` (separated by slashes, hyphens or dots) or ``yyyy-M-d``, with an optional time suffix."""
    day_first_pattern = rf"(\d\d?)([/.-])(\d\d?)\2{_YEAR_PATTERN}"
    year_first_pattern = rf"{_YEAR_PATTERN}-(\d\d?)-(\d\d?)"
    return _parse_date(
        text,
        f"(?:{day_first_pattern}|{year_first_pattern})(?: {_LENIENT_TIME_PATTERN})?",
        "$4$5-$3$6-$1$7",
    )


def compact_date(text: Column | str) -> Column:
    """Parse exactly eight digits as ``yyyyMMdd``."""
    return _parse_date(text, rf"{_YEAR_PATTERN}(\d\d)(\d\d)", "$1-$2-$3")


def compact_month(text: Column | str) -> Column:
    """Parse exactly six digits as ``yyyyMM`` and return the first day of that month."""
    return _parse_date(text, rf"{_YEAR_PATTERN}(\d\d)", "$1-$2-01")


def parse_year_first_date(text: Column | str) -> Column:
    """Parse a ``yyyy/M/d`` date."""
    return _parse_date(text, rf"{_YEAR_PATTERN}/(\d\d?)/(\d\d?)", "$1-$2-$3")


def month_label(text: Column | str) -> Column:
    """Format a year-month or a year-first date as ``yyyyMM``.

    Text that starts with six digits passes through unvalidated, so that a load can reject an invalid label such as
    ``202213`` instead of silently dropping it.
    """
    date_text = regexp_extract_or_null(
        text, rf"\A\d{{4}}([/-])\d\d?(?:\1\d\d?(?: {_TIME_PATTERN})?)?\z", 0
    )
    date = regexp_extract_or_null(
        F.translate(date_text, "/", "-"), rf"\A{_YEAR_PATTERN}\S*", 0
    ).try_cast("date")
    return F.coalesce(
        regexp_extract_or_null(text, r"(?s)\A\d{6}.*", 0),
        (F.year(date) * 100 + F.month(date)).cast("string"),
    )


def parse_log_timestamp(text: Column | str) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as a timestamp without time zone."""
    return regexp_extract_or_null(
        text, rf"\A(?!0000)\d{{4}}-\d\d-\d\d {_TIME_PATTERN}\z", 0
    ).try_cast("timestamp_ntz")


def is_valid_month(label: Column | str) -> Column:
    """Return whether ``label`` is ``yyyyMM`` with a month from 01 to 12. Null input returns null."""
    return F.regexp_like(label, F.lit(r"\A\d{4}(?:0[1-9]|1[0-2])\z"))


def quarter_of(label: Column | str) -> Column:
    """Return the quarter of a month label, such as ``2022Q4``, or null if the label is invalid."""
    quarter = F.ceil(F.substring(label, 5, 2).cast("int") / 3).cast("string")
    return F.when(
        is_valid_month(label), F.concat(F.substring(label, 1, 4), F.lit("Q"), quarter)
    )


def quarter_partition(label: Column | str) -> Column:
    """Return the partition value for a month label: its quarter, or ``unknown``."""
    return F.coalesce(quarter_of(label), F.lit(UNKNOWN_QUARTER))


def month_index(label: Column | str) -> Column:
    """Convert a valid month label to an integer index in which consecutive months differ by one."""
    return F.substring(label, 1, 4).try_cast("int") * 12 + F.substring(
        label, 5, 2
    ).try_cast("int")


def _parse_date(text: Column | str, pattern: str, iso_template: str) -> Column:
    """Cast the capture groups of ``pattern``, in ISO order, to a date. A non-match has empty groups and yields null."""
    return F.regexp_replace(text, rf"(?s)\A(?:{pattern}\z|.*)", iso_template).try_cast(
        "date"
    )
