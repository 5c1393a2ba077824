"""Map free-text values to standard codes. Inputs should already be cleaned with ``scrub``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedworks.functions.text import (
    literal_alternation,
    regexp_extract_or_null,
    folded,
    map_lookup,
    strip_punctuation,
)

PREPAID = "prepaid"
POSTPAID = "postpaid"
VENDOR_FILE = "VENDOR_FTP_FILE"

# English and Vietnamese substrings ("trả trước", "trả sau" and their initials) that identify a pay type.
_PREPAID_FRAGMENTS = ("pre", "truoc", "tt")
_POSTPAID_FRAGMENTS = ("post", "sau", "ts")

# English and Vietnamese words for the two gender codes.
_GENDERS = {"m": "M", "male": "M", "nam": "M", "f": "F", "female": "F", "nu": "F"}


def pay_type(text: Column | str) -> Column:
    """Map text to ``prepaid``, ``postpaid`` or null. Prepaid takes precedence if both match."""
    normalized = folded(text)
    return F.when(
        normalized.rlike(literal_alternation(_PREPAID_FRAGMENTS)), PREPAID
    ).when(normalized.rlike(literal_alternation(_POSTPAID_FRAGMENTS)), POSTPAID)


def gender(text: Column | str) -> Column:
    """Map text to ``M``, ``F`` or null."""
    return map_lookup(folded(text), _GENDERS)


def birth_year(text: Column | str) -> Column:
    """Return a four-digit year from 1931 to 2029 as a string, or null for any other value."""
    return regexp_extract_or_null(
        strip_punctuation(text), r"\A(193[1-9]|19[4-9]\d|20[0-2]\d)\z"
    )


def normalize_source_channel(code: Column | str) -> Column:
    """Expand the channel code ``VT`` to ``VENDOR_FILE``, leaving other codes unchanged."""
    return F.regexp_replace(code, r"\AVT\z", VENDOR_FILE)
