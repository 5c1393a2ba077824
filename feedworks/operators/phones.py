"""Normalize phone numbers to international format and migrate retired prefixes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions.text import (
    literal_alternation,
    normalize_identifier,
    regexp_extract_or_null,
    map_lookup,
    scrub,
)
from feedworks.sources.lookups import Prefixes

DIAL_CODE = "84"
MOBILE = "so_di_dong"
LANDLINE = "so_co_dinh"
UNKNOWN = "unknown"

# The routing code that some switches prepend to a number, and the maximum number of stacked prefixes to strip.
_ROUTING_CODE = "84004"
_MAX_PREFIX_LAYERS = 29

_LINE_TYPES = {
    "mobile": MOBILE,
    "area": LANDLINE,
    "old_mobile": MOBILE,
    "old_area": LANDLINE,
}


def with_phone(
    rows: DataFrame,
    source: str,
    prefixes: Prefixes,
    *,
    number: str | None = None,
    strict: str | None = None,
    line_type: str | None = None,
    dial_code: str = DIAL_CODE,
) -> DataFrame:
    """Normalize the phone column ``source``, adding each output for which a column name is given.

    ``strict`` is the dial code plus the national number, or null if the text contains non-digit characters or
    has nine or more digits that match no prefix. ``number`` falls back to the scrubbed text instead, so that
    an unparseable phone number still identifies its row. ``line_type`` is mobile, landline or unknown.
    """
    patterns = _build_number_patterns(prefixes)
    digits, kind = F.col("_digits"), F.col("_kind")
    first_matching_kind = F.coalesce(
        *(
            F.when(digits.rlike(rf"\A{pattern}"), name)
            for name, pattern in patterns.items()
        )
    )
    retired_prefix = regexp_extract_or_null(
        digits, rf"\A({patterns['old_mobile']}|{patterns['old_area']})"
    )
    prefix_replacements = {
        **{f"old_mobile {old}": new for old, new in prefixes.old_mobile.items()},
        **{f"old_area {old}": new for old, new in prefixes.old_area.items()},
    }
    national_number = F.coalesce(
        _replace_retired_prefix(
            map_lookup(F.concat_ws(" ", kind, "_retired"), prefix_replacements)
        ),
        F.expr("if(_kind is not null or length(_digits) < 9, _digits, null)"),
    )
    output_columns = {
        number: F.coalesce("_strict", "_typed"),
        strict: F.col("_strict"),
        line_type: F.coalesce(map_lookup(kind, _LINE_TYPES), F.lit(UNKNOWN)),
    }
    return (
        rows.withColumn("_typed", scrub(source))
        .withColumn(
            "_digits",
            regexp_extract_or_null(
                normalize_identifier("_typed"),
                _build_prefix_strip_pattern(patterns, dial_code) + r"(\d*+)\z",
            ),
        )
        .withColumn("_kind", first_matching_kind)
        .withColumn("_retired", F.when(kind.startswith("old_"), retired_prefix))
        .withColumn("_strict", F.concat(F.lit(dial_code), national_number))
        .withColumns({name: column for name, column in output_columns.items() if name})
        .drop("_typed", "_digits", "_kind", "_retired", "_strict")
    )


def classify_line_type(
    number: str, prefixes: Prefixes, dial_code: str = DIAL_CODE
) -> Column:
    """Recompute the line type of a ``number`` normalized by :func:`with_phone`.

    For very short input it differs from the raw value's line type, because the dial code is then parsed as a prefix.
    """
    patterns = _build_number_patterns(prefixes)
    strip_pattern = _build_prefix_strip_pattern(patterns, dial_code)
    matches = (
        F.when(F.rlike(number, F.lit(strip_pattern + pattern)), _LINE_TYPES[kind])
        for kind, pattern in patterns.items()
    )
    return F.coalesce(*matches, F.lit(UNKNOWN))


def with_lenient_phone(
    rows: DataFrame,
    source: str,
    prefixes: Prefixes,
    *,
    international: str,
    local: str,
    keep_invalid: bool = False,
) -> DataFrame:
    """Normalize ``source`` to ``84...`` and ``0...`` formats, validating only length, for quick joins between extracts.

    Values that do not normalize to nine characters become null, or the scrubbed text if ``keep_invalid`` is set.
    """
    strip_pattern = rf"\A(?:0(?=\d{{9,}}\z)|{DIAL_CODE}(?=\d{{9,}}\z))"
    retired_pattern = (
        rf"(?s)\A(?=.{{10}}\z)({literal_alternation(prefixes.old_mobile)})"
    )
    national_number = F.coalesce(
        _replace_retired_prefix(map_lookup("_retired", prefixes.old_mobile)), "_digits"
    )
    fallback = scrub(source) if keep_invalid else F.lit(None)
    output_prefixes = {international: DIAL_CODE, local: "0"}
    output_columns = {
        name: F.coalesce(F.concat(F.lit(prefix), "_digits"), fallback)
        for name, prefix in output_prefixes.items()
    }
    return (
        rows.withColumn(
            "_digits",
            F.regexp_replace(normalize_identifier(scrub(source)), strip_pattern, ""),
        )
        .withColumn("_retired", regexp_extract_or_null("_digits", retired_pattern))
        .withColumn(
            "_digits", regexp_extract_or_null(national_number, r"(?s)\A(.{9})\z")
        )
        .withColumns(output_columns)
        .drop("_digits", "_retired")
    )


def _build_number_patterns(prefixes: Prefixes) -> dict[str, str]:
    """Return a regex per number kind, in order of precedence, that consumes the prefix of a national number."""
    return {
        "mobile": rf"(?=\d{{9}}\z){literal_alternation(prefixes.mobile)}",
        "area": rf"(?=\d{{9,10}}\z){literal_alternation(prefixes.area)}(?=\d{{7,8}}\z)",
        "old_mobile": rf"(?=\d{{10}}\z){literal_alternation(prefixes.old_mobile)}",
        "old_area": rf"(?=\d{{9,10}}\z){literal_alternation(prefixes.old_area)}(?=\d{{7,8}}\z)",
    }


def _build_prefix_strip_pattern(patterns: Mapping[str, str], dial_code: str) -> str:
    """Build a regex that strips repeated routing codes, trunk zeros and dial codes until a known number remains."""
    prefix_layer = (
        rf"(?=\d{{9}})(?:{_ROUTING_CODE}(?=\d{{9}}))?+0?+(?:{dial_code}(?=\d{{9}}))?+"
    )
    has_extra_prefix = (
        rf"(?=0|{dial_code}|{_ROUTING_CODE})(?!{'|'.join(patterns.values())})"
    )
    return rf"\A(?:{prefix_layer}(?:{has_extra_prefix}{prefix_layer}){{0,{_MAX_PREFIX_LAYERS - 1}}}+)?+"


def _replace_retired_prefix(new_prefix: Column) -> Column:
    """Replace the ``_retired`` prefix of ``_digits`` with ``new_prefix``; return null if there is no retired prefix."""
    return F.concat(new_prefix, F.expr("substring(_digits, length(_retired) + 1)"))
