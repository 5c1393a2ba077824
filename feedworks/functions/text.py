"""Text normalization: whitespace, null placeholders, punctuation, accents and case."""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Iterable, Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Strings that exports and spreadsheets use for missing values.
NULL_PLACEHOLDERS = (
    "null",
    "nan",
    "none",
    "n/a",
    "#n/a",
    "#ref!",
    "<na>",
    "(null)",
    ".",
    ",",
)

_WORD_BREAK = chr(0xFFFF)

# Hangul syllable code points are ordered by leading consonant, then vowel, then optional final consonant.
_LEADS, _VOWELS, _FINALS = (
    "".join(map(chr, range(start, start + count)))
    for start, count in ((0x1100, 19), (0x1161, 21), (0x11A8, 27))
)
_DECOMPOSE_HANGUL_SQL = f"""part -> if(part < '가' or part > '힣', part, concat(
    substring('{_LEADS}', (ascii(part) - ascii('가')) div 588 + 1, 1),
    substring('{_VOWELS}', (ascii(part) - ascii('가')) div 28 % 21 + 1, 1),
    trim(substring(' {_FINALS}', (ascii(part) - ascii('가')) % 28 + 1, 1))
))"""

# For Latin letters with one-to-one case mappings, ``initcap`` is correct under any session config. It only starts words
# after a space, so a sentinel and a space are temporarily inserted before the remaining letter runs. All other text has
# its final sigmas substituted first, then is title-cased run by run under a collation that no config setting affects.
# The common ranges are separate alternatives because Java evaluates a character class with one nested call per range.
_PLAIN_LATIN = r"\A(?:[\x00-\x7f]++|[Ạ-ỹ]|[\xe0-į]|[\xa0\xc0-\xdeŨũƠơƯừ-̈́])*+\z"
_CASE_IGNORABLE = r"[\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}\x27.:\xb7·՟״‘’․‧]"
_FINAL_SIGMA = rf"(?<=\p{{LC}})Σ(?!{_CASE_IGNORABLE}*+[\p{{IsLowercase}}\p{{IsUppercase}}\p{{Lt}}])"
_TITLE_CASE_SQL = rf"""text -> if(
    text not rlike r'{_PLAIN_LATIN}',
    array_join(transform(
        regexp_extract_all(regexp_replace(text, r'{_FINAL_SIGMA}', 'ς'), r'\p{{LC}}+|\P{{LC}}+', 0),
        run -> if(run rlike r'\P{{LC}}', run, collate(
            initcap(collate(left(run, 1), 'UNICODE'))
            || lower(collate(replace(substring(run, 2), 'Σ', 'σ'), 'UNICODE')),
            'UTF8_BINARY'
        ))
    ), ''),
    replace(initcap(regexp_replace(text, r'[^ \p{{LC}}](?=\p{{LC}})', '$0{_WORD_BREAK} ')), '{_WORD_BREAK} ')
)"""


def literal_alternation(literals: Iterable[str]) -> str:
    """Build a regex that matches any of ``literals`` verbatim, trying them in order."""
    alternatives = [re.escape(literal) for literal in literals]
    return f"(?:{'|'.join(alternatives)})" if alternatives else "(?!)"


def regexp_extract_or_null(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a group from the first match. Unlike ``regexp_extract``, no match returns null, not an empty string."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)


def map_lookup(key: Column | str, mapping: Mapping[str, str | None]) -> Column:
    """Look up ``key`` in a small mapping, returning null if it is missing."""
    return F.try_element_at(
        F.from_json(
            F.lit(json.dumps(mapping, ensure_ascii=False)), "map<string, string>"
        ),
        key,
    )


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a constant string array. Unlike ``lit``, this avoids a Py4J call per element."""
    return F.from_json(
        F.lit(json.dumps(list(values), ensure_ascii=False)), "array<string>"
    )


def trim(text: Column | str) -> Column:
    """Remove Unicode whitespace, such as tabs and no-break spaces, from both ends."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def scrub(text: Column | str, extra_placeholders: Iterable[str] = ()) -> Column:
    """Trim whitespace and convert empty strings and null placeholders (case-insensitive) to null."""
    placeholder_pattern = literal_alternation([*NULL_PLACEHOLDERS, *extra_placeholders])
    return regexp_extract_or_null(
        text, rf"(?siU)\A\s*+(?!{placeholder_pattern}\s*\z)(.*\S)"
    )


def halve_double_spaces(text: Column | str) -> Column:
    """Replace each pair of spaces with one space, in a single pass."""
    return F.replace(text, F.lit("  "), F.lit(" "))


def remove_spaces(text: Column | str) -> Column:
    """Remove all ASCII spaces."""
    return F.replace(text, F.lit(" "))


def strip_punctuation(text: Column | str) -> Column:
    """Drop the ``.0`` or ``,00`` that a spreadsheet appends to a number, then all ASCII punctuation."""
    return trim(F.regexp_replace(halve_double_spaces(text), r"[.,]00?\z|\p{Punct}", ""))


def normalize_identifier(text: Column | str) -> Column:
    """Remove punctuation and spaces from a phone, ID or insurance number."""
    return remove_spaces(strip_punctuation(text))


def fold_accents(text: Column | str) -> Column:
    """Apply canonical decomposition, remove all accents and other combining marks, and map đ to d."""
    parts = F.regexp_extract_all(
        F.translate(text, *_build_accent_translation()),
        F.lit(r"[^가-힣\p{M}]+|[가-힣]"),
        0,
    )
    return F.array_join(
        F.call_function("transform", parts, F.expr(_DECOMPOSE_HANGUL_SQL)), ""
    )


def folded(text: Column | str) -> Column:
    """Remove accents and convert to lowercase."""
    return F.lower(fold_accents(text))


def title_case(text: Column | str) -> Column:
    """Capitalize every run of cased letters: ``p.đrin 12a`` becomes ``P.Đrin 12A``.

    Full Unicode case mappings apply regardless of the session config, so ``ßen`` becomes ``Ssen``.
    """
    # Transforming a one-element array binds the text to a lambda variable, so it is evaluated only once.
    return F.array_min(
        F.call_function("transform", F.array(text), F.expr(_TITLE_CASE_SQL))
    )


def plain_label(text: Column | str) -> Column:
    """Remove accents and punctuation from a category label, leaving case conversion to the caller."""
    return strip_punctuation(fold_accents(text))


def name_key(name: Column | str) -> Column:
    """Build a join key from a name, ignoring accents, spaces and case."""
    return remove_spaces(folded(scrub(name)))


def comparable_name_key(name: Column | str) -> Column:
    """Return :func:`name_key`, or null if the key is empty or all digits and therefore cannot identify a person."""
    return regexp_extract_or_null(name_key(name), r"(?s)\A(?!\d*+\z)(.*)")


def words(text: Column | str) -> Column:
    """Tokenize the lowercased, unaccented text into runs of ASCII letters and digits."""
    return F.regexp_extract_all(folded(text), F.lit("[a-z0-9]+"), 0)


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Build ``translate`` arguments mapping each character whose NFD form is one base plus any marks to that base."""
    base_chars = {"đ": "d", "Đ": "D"}
    for char in filter(unicodedata.decomposition, map(chr, range(sys.maxunicode + 1))):
        parts = [
            part
            for part in unicodedata.normalize("NFD", char)
            if unicodedata.category(part)[0] != "M"
        ]
        if len(parts) == 1 and parts[0] != char:
            base_chars[char] = parts[0]
    return "".join(base_chars), "".join(base_chars.values())
