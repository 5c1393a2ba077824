"""Unoptimized scalar reference implementations of the standardization rules."""

import re
import string
import unicodedata
from datetime import date
from difflib import SequenceMatcher
from functools import cache
from itertools import groupby

from tests.support.tables import read_rows

WHITESPACE_CHARS = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)
NULL_PLACEHOLDERS = {
    "",
    ".",
    ",",
    "null",
    "nan",
    "none",
    "n/a",
    "#n/a",
    "#ref!",
    "<na>",
    "(null)",
}


def null_safe(rule):
    return lambda text, *args: None if text is None else rule(text, *args)


def fits(pattern, text):
    return re.fullmatch(pattern, text, re.ASCII)


@null_safe
def scrub(text):
    return (
        None
        if text.strip(WHITESPACE_CHARS).lower() in NULL_PLACEHOLDERS
        else text.strip(WHITESPACE_CHARS)
    )


@null_safe
def strip(text):
    text = re.sub(r"[.,]00?\Z", "", text.replace("  ", " "))
    return "".join(c for c in text if c not in string.punctuation).strip(
        WHITESPACE_CHARS
    )


@null_safe
def bare(text):
    return strip(text).replace(" ", "")


@null_safe
def unaccent(text):
    base_chars = (
        c
        for c in unicodedata.normalize("NFD", text)
        if not unicodedata.category(c).startswith("M")
    )
    return "".join(base_chars).replace("đ", "d").replace("Đ", "D")


@null_safe
def title(text):
    runs = groupby(text, lambda c: unicodedata.category(c) in ("Lu", "Ll", "Lt"))
    return "".join(
        "".join(run).capitalize() if is_cased else "".join(run)
        for is_cased, run in runs
    )


lower = null_safe(str.lower)
upper = null_safe(str.upper)


def name_key(text):
    return scrub(text) and unaccent(scrub(text)).replace(" ", "").lower()


def usable_name_key(text):
    key = name_key(text)
    return None if key is None or fits(r"\d*", key) else key


def date_or_none(year, month, day=1):
    try:
        return (
            date(int(year), int(month), int(day)) if 1678 <= int(year) <= 2261 else None
        )
    except ValueError:
        return None


def is_valid_time(text, pattern):
    return bool(fits(pattern, text)) and all(
        int(part) < limit for part, limit in zip(text.split(":"), (24, 60, 60))
    )


@null_safe
def day_first(text):
    date_part, separator, time_part = text.partition(" ")
    if separator and not is_valid_time(time_part, r"\d\d?:\d\d(:\d\d)?"):
        return None
    if match := fits(r"(\d\d?)([/.-])(\d\d?)\2(\d{4})", date_part):
        return date_or_none(match[4], match[3], match[1])
    return formed_date(date_part, r"(\d{4})-(\d\d?)-(\d\d?)")


@null_safe
def formed_date(text, pattern=r"(\d{4})(\d\d)(\d\d)"):
    match = fits(pattern, text)
    return match and date_or_none(*match.groups())


def parse_month_start(text):
    return formed_date(text, r"(\d{4})(\d\d)")


@null_safe
def month_label(text):
    if fits(r"\d{6}", text[:6]):
        return text
    date_part, separator, time_part = text.partition(" ")
    date_fields = date_part.split("/" if "/" in date_part else "-")
    if not fits(r"\d{4}( \d\d?){1,2}", " ".join(date_fields)):
        return None
    if separator and (
        len(date_fields) < 3 or not is_valid_time(time_part, r"\d\d:\d\d:\d\d")
    ):
        return None
    return date_or_none(*date_fields) and f"{date_or_none(*date_fields):%Y%m}"


def is_month(label):
    return bool(label and fits(r"\d{6}", label)) and 1 <= int(label[4:]) <= 12


@null_safe
def pay_type(text):
    keywords = {"prepaid": ("pre", "truoc", "tt"), "postpaid": ("post", "sau", "ts")}
    return next(
        (
            code
            for code, terms in keywords.items()
            if any(term in unaccent(text).lower() for term in terms)
        ),
        None,
    )


@null_safe
def gender(text):
    aliases_by_code = {"M": ("m", "male", "nam"), "F": ("f", "female", "nu")}
    return next(
        (
            code
            for code, aliases in aliases_by_code.items()
            if unaccent(text).lower() in aliases
        ),
        None,
    )


@null_safe
def birth_year(text):
    return (
        strip(text)
        if fits(r"\d{4}", strip(text)) and 1931 <= int(strip(text)) <= 2029
        else None
    )


@null_safe
def insurance(text):
    match = fits(r"(\d+)()", bare(text)) or fits(r"(\d{7,})([A-Za-z]{1,3})", bare(text))
    return (
        f"{int(match[1]):010d}{match[2].upper()}"
        if match and int(match[1]) < 10**10
        else None
    )


def words(text):
    return re.findall("[a-z0-9]+", unaccent(text or "").lower())


def levenshtein_distance(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_char != right_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


class LookupRules:
    """Standardization rules that depend on the lookup tables in a data directory."""

    def __init__(self, data_dir):
        self.prefixes = sorted(
            read_rows(data_dir, "number_prefixes"), key=lambda row: row.list_no
        )
        self.spellings = {
            row.spelling: row.province for row in read_rows(data_dir, "province_names")
        }
        self.places = read_rows(data_dir, "gazetteer")
        self.closest = cache(self.closest)
        self.names_below = cache(self.names_below)

    def listed(self, kind, text):
        return [
            row
            for row in self.prefixes
            if row.kind == kind and text.startswith(row.prefix)
        ]

    def migrated(self, entry, text):
        is_retired = entry.kind.startswith("old") and entry.replacement is not None
        return (
            entry.replacement + text.removeprefix(entry.prefix) if is_retired else text
        )

    def recognized(self, digits):
        lengths = {
            "mobile": [9],
            "area": [9, 10],
            "old_mobile": [10],
            "old_area": [9, 10],
        }
        entries = (
            entry
            for kind in lengths
            if len(digits) in lengths[kind]
            for entry in self.listed(kind, digits)
        )
        return next(
            (
                e
                for e in entries
                if "mobile" in e.kind or len(digits) - len(e.prefix) in (7, 8)
            ),
            None,
        )

    def phone(self, text):
        """Normalize a phone number and return (lenient number, strict number, line type)."""
        text = scrub(text)
        digits = bare(text)
        if text is None or not fits(r"\d*", digits):
            return text, None, "unknown"
        for _ in range(29):
            for prefix, min_length in (("84004", 14), ("0", 9), ("84", 11)):
                digits = (
                    digits.removeprefix(prefix) if len(digits) >= min_length else digits
                )
            if entry := self.recognized(digits):
                number = "84" + self.migrated(entry, digits)
                return (
                    number,
                    number,
                    "so_di_dong" if "mobile" in entry.kind else "so_co_dinh",
                )
            if len(digits) < 9:
                return "84" + digits, "84" + digits, "unknown"
        return text, None, "unknown"

    def identity(self, text):
        """Classify an ID number and return (format code, normalized number, document type)."""
        cleaned = bare(scrub(text)) or ""
        while cleaned.startswith("0") and len(re.findall("[0-9]", cleaned)) > 12:
            cleaned = cleaned[1:]
        id_formats = [
            (r"\d{9}", cleaned, "CMND_9"),
            (r"\d{9}[A-Za-z]{3}", cleaned[:9], "CMND_9"),
            (r"\d{12}", cleaned, "CCCD_12"),
            (r"[A-Za-z]\d{7}", cleaned, "PASSPORT_VN"),
            (r"(?!\d+\Z|\D+\Z)[A-Za-z\d]{8,9}", cleaned, "PASSPORT_NN"),
            (r"\d{8}", cleaned.zfill(9), "CMND_9"),
            (r"\d{10,11}", cleaned.zfill(12), "CCCD_12"),
        ]
        for code, (pattern, number, id_type) in enumerate(id_formats, start=1):
            is_invalid_id9 = id_type == "CMND_9" and not self.listed("id9", number)
            is_invalid_id12 = id_type == "CCCD_12" and (
                not self.listed("id12", number)
                or number[3:4] > "1"
                and number[4:6] > "25"
            )
            if fits(pattern, cleaned) and not is_invalid_id9 and not is_invalid_id12:
                return code, number.upper(), id_type
        return 8, None, "unknown"

    def closest(self, phrase):
        matcher = SequenceMatcher(None, b=phrase, autojunk=False)
        scores = []
        for spelling in self.spellings:
            matcher.set_seq1(spelling)
            if (
                matcher.real_quick_ratio() >= 0.85
                and matcher.quick_ratio() >= 0.85
                and matcher.ratio() >= 0.85
            ):
                scores.append((matcher.ratio(), spelling))
        return self.spellings[max(scores)[1]] if scores else None

    def province(self, address):
        if scrub(address) is None:
            return None
        unpunctuated = "".join(
            " " if c in string.punctuation else c for c in scrub(address)
        )
        tokens = (
            unaccent(unpunctuated)
            .replace("  ", " ")
            .strip(WHITESPACE_CHARS)
            .lower()
            .split(" ")
        )
        return next(
            filter(
                None, (self.closest(" ".join(tokens[-n:][:3])) for n in range(1, 7))
            ),
            None,
        )

    def names_below(self, *parents):
        if not parents:
            return [
                (words(spelling), province)
                for spelling, province in self.spellings.items()
            ]
        return [
            (words(name), name)
            for name in {
                row[len(parents)]
                for row in self.places
                if row[: len(parents)] == parents
            }
        ]

    def split(self, address):
        """Parse an address into (province, district, ward)."""
        tokens, components = words(address), []
        while len(components) < 3:
            matches = [
                (-len(phrase), -start, name)
                for phrase, name in self.names_below(*components)
                for start in range(len(tokens))
                if phrase and tokens[start : start + len(phrase)] == phrase
            ]
            if not matches:
                break
            _, negated_start, name = min(matches)
            tokens, components = tokens[:-negated_start], [*components, name]
        return (*components, None, None, None)[:3]


get_lookup_rules = cache(LookupRules)
