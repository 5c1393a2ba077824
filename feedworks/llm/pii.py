"""PII detection and redaction for plain or obfuscated email addresses, IP addresses, card numbers and phone numbers.

A pipeline of normalizers rewrites escapes, homoglyphs, spaced-out letters, "at" and "dot" obfuscations and spelled-out
digits. Each step keeps an offset mapping back to its input, so a match in the normalized text is reported and redacted
at its position in the original text.
"""

from __future__ import annotations

import html
import re
import string
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.llm.frames import make_text_udf, sanitize_text
from feedworks.llm.homoglyphs import normalize_homoglyph

PII_KINDS = ("email", "ip", "card", "phone")

Span = tuple[int, int]
Edit = tuple[int, int, str]

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "disguised": pa.bool_(),
        }
    )
)


def find_pii(docs: DataFrame) -> DataFrame:
    """Add ``personal_data``, an array of ``kind, start, end, disguised`` in :data:`PII_KINDS` order, then by offset.

    Offsets are in code points of the original text, and ``end`` is exclusive. Plain matches of the same kind never
    overlap. An obfuscated match is included unless it is contained in a plain match of the same kind. Each row's full
    text is scanned independently, so ids may be null or duplicated; a null or empty text has no spans. Empty input
    yields empty output. Other columns are preserved, but an existing ``personal_data`` column is overwritten.
    """
    schema = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"
    find_pii_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(map(_find_pii_spans, texts.to_pylist()), _SPANS_TYPE),
        schema,
    )
    return docs.withColumn("personal_data", find_pii_udf(sanitize_text()))


def redact(docs: DataFrame) -> DataFrame:
    """Replace each PII match in ``text`` with a placeholder such as ``<EMAIL>``, preserving other content and nulls.

    Overlapping matches are merged and use the placeholder of the first match.
    """
    redact_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(map(_redact_text, texts.to_pylist())),
        "string",
    )
    return docs.withColumn(
        "text", F.when(F.col("text").isNotNull(), redact_udf(sanitize_text()))
    )


def _find_pii_spans(text: str) -> list[tuple[str, int, int, bool]]:
    rewrites = []
    normalized = text
    for normalizer in _NORMALIZERS:
        if edits := list(normalizer(normalized)):
            rewrites.append(_EditedText(normalized, edits))
            normalized = rewrites[-1].text
    all_spans = []
    for kind, detect in zip(
        PII_KINDS,
        (_find_emails, _find_ip_addresses, _find_card_numbers, _find_phone_numbers),
        strict=True,
    ):
        plain_spans = list(detect(text))
        spans = [(kind, start, end, False) for start, end in plain_spans]
        for start, end in detect(normalized) if rewrites else ():
            for rewrite in reversed(rewrites):
                start, end = rewrite.source_of(start)[0], rewrite.source_of(end - 1)[1]
            num_preceding = bisect_right(plain_spans, (start, len(text)))
            if not num_preceding or plain_spans[num_preceding - 1][1] < end:
                spans.append((kind, start, end, True))
        all_spans += sorted(spans)
    return all_spans


def _redact_text(text: str) -> str:
    # Redacting part of a digit run can expose another valid number, so repeat until there are no matches.
    while spans := _find_pii_spans(text):
        parts, prev_end = [], 0
        for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
            if start >= prev_end:
                parts += [text[prev_end:start], f"<{kind.upper()}>"]
            prev_end = max(prev_end, end)
        text = "".join(parts) + text[prev_end:]
    return text


class _EditedText:
    """The result of applying ordered ``(start, end, replacement)`` edits, with an offset mapping to the source text."""

    def __init__(self, source: str, edits: Iterable[Edit]):
        self.starts = [0]
        self.ends = [0]
        self.sources = [(0, 0)]
        parts = []
        for start, end, replacement in edits:
            parts += [source[self.sources[-1][1] : start], replacement]
            self.starts.append(self.ends[-1] + len(parts[-2]))
            self.ends.append(self.starts[-1] + len(replacement))
            self.sources.append((start, end))
        self.text = "".join(parts) + source[self.sources[-1][1] :]

    def source_of(self, position: int) -> Span:
        """Return the source span that corresponds to the character at ``position`` in the edited text."""
        edit_index = bisect_right(self.starts, position) - 1
        if position < self.ends[edit_index]:
            return self.sources[edit_index]
        source_position = self.sources[edit_index][1] + position - self.ends[edit_index]
        return source_position, source_position + 1


# Detectors. All run in linear time, even on very long runs of letters or digits.

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_ADDRESS = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _find_emails(text: str) -> Iterator[Span]:
    cursor = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = cursor + len(
            text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        cursor = domain.start()
        if start < cursor:
            cursor = domain.end()
            yield start, cursor


def _find_ip_addresses(text: str) -> Iterator[Span]:
    for match in _IP_ADDRESS.finditer(text):
        octets = [octet.lstrip("0") for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets):
            yield match.span()


def _find_card_numbers(text: str) -> Iterator[Span]:
    for match in _DIGIT_RUN.finditer(text):
        digits = _digits(match[0])
        if 13 <= len(digits) <= 19 and _passes_luhn(digits):
            yield match.span()


def _find_phone_numbers(text: str) -> Iterator[Span]:
    return (
        match.span()
        for match in _PHONE.finditer(text)
        if 9 <= len(_digits(match[0])) <= 15
    )


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


# Normalizers. Each yields the edits that reverse one type of obfuscation.

# The digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_WORD_TO_DIGIT = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_WORD_TO_DIGIT |= {"oh": "0", "plus": "+"}
# These words usually have a non-numeric meaning, so they are converted only next to another number word or digits.
_AMBIGUOUS_NUMBER_WORDS = {
    "one",
    "oh",
    "null",
    "un",
    "uno",
    "dos",
    "tres",
    "sept",
    "neuf",
    "acht",
}
_NUMBER_WORD = re.compile(rf"\b(?:{'|'.join(_WORD_TO_DIGIT)})\b")
_REPEAT_COUNTS = {"double": 2, "triple": 3}
_REPEATED_DIGIT = re.compile(
    rf"\b({'|'.join(_REPEAT_COUNTS)})[ -]({_DIGIT_NAMES[0].replace(' ', '|')}|oh|[0-9])\b"
)
_SPOKEN_DIGIT_SEPARATOR = re.compile(r",? ?|-")
_NUMBER_SEPARATOR = re.compile(r"[ ,.()-]{1,3}")

_ESCAPE = re.compile(
    r"&(?:#0{0,2}[0-9]{2,3}|#[xX][0-9a-fA-F]{2}|commat|period|plus|nbsp);|%40(?=[A-Za-z])"
)
_SPACED_LETTERS = re.compile(r"(?<![\w'’])\w(?: [\w.@+-](?!\w)){6,}+")
_LOOSE_EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]++@[\w.-]++")
_NOT_ASCII = re.compile(r"[^\x00-\x7fÀ-ÿ]")
# Letters commonly substituted for 0 and 1, and a pattern for numbers that may contain them.
_LOOKALIKE_DIGITS = {"O": "0", "o": "0", "I": "1", "l": "1"}
_LOOKALIKE_NUMBER = re.compile(r"(?<![\w.-])[0-9OoIl]++(?:[.-][0-9OoIl]++\b)*+\b")
_DIGIT = re.compile("[0-9]")
_OPEN, _CLOSE = r"[\[({<] ?", r" ?[\])}>]"
# Common top-level domains and email provider domain prefixes.
_TOP_LEVEL_DOMAINS = (
    "com|org|net|edu|gov|info|biz|io|co|eu|us|uk|ca|au|de|ch|fr|es|nl|ru|cn|jp|br|vn"
)
_EMAIL_PROVIDER = re.compile("mail|gmail|yahoo|outlook|hotmail|icloud|proton|gmx")
# A space-delimited "point" or "." is usually prose, so match only before a top-level domain or ("." only) between digits.
_SPACED_DOT = rf"dot|punkt|punto|(?:point|\.)(?= (?:{_TOP_LEVEL_DOMAINS})\b)|\.(?<=[0-9] \.)(?= [0-9])"
_DOT = rf"(?:[ ]?{_OPEN}(?:dot|punkt|point|punto|\.){_CLOSE} ?| {{1,3}}(?:{_SPACED_DOT}) {{1,3}}|_dot_|-dot-)"
_OBFUSCATED_SEPARATOR = re.compile(
    rf"{_OPEN}(?:(at|arroba|arobase|@)|dot|punkt|point|punto|\.){_CLOSE} ?|_(?:(at)|dot)_|-dot-"
    rf"| (?:(@|arroba|arobase)|{_SPACED_DOT}) {{1,3}}"
)
# Accept any TLD after a spelled-out dot, unless the domain starts with a determiner, as in "look at this dot here".
_DOMAIN_LABEL = rf"(?>[a-z0-9-]{{1,63}}?(?:\.|{_DOT}))"
_DETERMINERS = "a|an|the|this|that|each|every|one|any|another|which"
_SPELLED_DOMAIN = rf"(?!(?:{_DETERMINERS}) ){_DOMAIN_LABEL}{{0,7}}[a-z0-9-]{{1,63}}?{_DOT}[a-z]{{2,63}}"
_BARE_AT = re.compile(
    rf"(?:  {{0,2}}at {{1,3}}|-at-| @|@ )(?=({_DOMAIN_LABEL}{{1,8}}(?:{_TOP_LEVEL_DOMAINS})|{_SPELLED_DOMAIN})\b)"
)
_LOCAL_PART_HINT = re.compile(r"(?:[0-9_]|[a-z]\.[a-z])[a-z]*\Z")
_MAX_LOCAL_PART_LENGTH = 64


def _lower_preserving_length(text: str) -> str:
    """Lowercase the text without changing its length. Only the dotted capital I would expand to two characters."""
    return text.replace("İ", "i").lower()


def _decode_escapes(text: str) -> Iterator[Edit]:
    """Decode HTML character references and the URL-encoded at sign (``%40``)."""
    for match in _ESCAPE.finditer(text) if "&" in text or "%" in text else ():
        yield *match.span(), "@" if match[0] == "%40" else html.unescape(match[0])


def _normalize_homoglyphs(text: str) -> Iterator[Edit]:
    replacements = {
        character: normalize_homoglyph(character)
        for character in set(_NOT_ASCII.findall(text))
    }
    if homoglyphs := "".join(
        character
        for character, replacement in replacements.items()
        if replacement != character
    ):
        for match in re.finditer(f"[{homoglyphs}]", text):
            yield *match.span(), replacements[match[0]]


def _collapse_letter_spacing(text: str) -> Iterator[Edit]:
    for match in _SPACED_LETTERS.finditer(text) if " @ " in text else ():
        if "@" in match[0]:
            yield from (
                (position, position + 1, "")
                for position in range(match.start() + 1, match.end(), 2)
            )


def _normalize_bare_at(text: str) -> Iterator[Edit]:
    """Replace "at" before a domain with "@" only if the context suggests an email, unlike "for sale at example.com"."""
    lowered = _lower_preserving_length(text)
    for match in _BARE_AT.finditer(lowered):
        start, end = match.span()
        if (
            match[0] == "@ "
            or re.search(_DOT, match[1])
            or _EMAIL_PROVIDER.match(match[1])
            or _LOCAL_PART_HINT.search(
                lowered, max(start - _MAX_LOCAL_PART_LENGTH, 0), start
            )
            or (text[start:end].isupper() and text[end].islower())
        ):
            yield start, end, "@"


def _normalize_obfuscated_separators(text: str) -> Iterator[Edit]:
    last_end = 0
    for match in _OBFUSCATED_SEPARATOR.finditer(_lower_preserving_length(text)):
        start = match.start()
        while start > max(last_end, match.start() - 2) and text[start - 1] == " ":
            start -= 1
        last_end = match.end()
        yield start, last_end, "@" if match.lastindex else "."


def _strip_email_accents(text: str) -> Iterator[Edit]:
    """Strip accents only inside email addresses, which the ASCII-only detector would otherwise miss or truncate."""
    for address in _LOOSE_EMAIL.finditer(text) if "@" in text else ():
        for position, character in enumerate(address[0], address.start()):
            if (
                not character.isascii()
                and (
                    base_letter := unicodedata.normalize("NFD", character)[0]
                ).isascii()
            ):
                yield position, position + 1, base_letter


def _expand_repeated_digits(text: str) -> Iterator[Edit]:
    lowered = _lower_preserving_length(text)
    for match in (
        _REPEATED_DIGIT.finditer(lowered)
        if any(word in lowered for word in _REPEAT_COUNTS)
        else ()
    ):
        yield *match.span(), " ".join([match[2]] * _REPEAT_COUNTS[match[1]])


def _normalize_lookalike_digits(text: str) -> Iterator[Edit]:
    for number in _LOOKALIKE_NUMBER.finditer(text) if _DIGIT.search(text) else ():
        for position, character in enumerate(
            number[0] if _DIGIT.search(number[0]) else "", number.start()
        ):
            if character in _LOOKALIKE_DIGITS:
                yield position, position + 1, _LOOKALIKE_DIGITS[character]


def _normalize_spelled_digits(text: str) -> Iterator[Edit]:
    lowered = _lower_preserving_length(text)
    adjacent_to_prev = False
    for word, next_word in pairwise([*_NUMBER_WORD.finditer(lowered), None]):
        start, end = word.span()
        adjacent_to_next = bool(
            next_word and _NUMBER_SEPARATOR.fullmatch(lowered, end, next_word.start())
        )
        in_number = (
            adjacent_to_prev
            or adjacent_to_next
            or _is_adjacent_to_digits(lowered, start, end)
        )
        if next_word and _SPOKEN_DIGIT_SEPARATOR.fullmatch(
            lowered, end, next_word.start()
        ):
            end = next_word.start()
        elif word[0] == "plus" and lowered.startswith(" ", end):
            end += 1
        if in_number or word[0] not in _AMBIGUOUS_NUMBER_WORDS:
            yield start, end, _WORD_TO_DIGIT[word[0]]
        adjacent_to_prev = adjacent_to_next


def _is_adjacent_to_digits(text: str, start: int, end: int) -> bool:
    """Return whether a word is between two digits, follows a plus sign, or is joined to a digit by a dot or hyphen."""
    context = f"{text[max(start - 2, 0) : start]}|{text[end : end + 2]}"
    return bool(re.search(r"[0-9] \| [0-9]|(?:\+|[0-9][.-])\||\|[.-][0-9]", context))


_NORMALIZERS: tuple[Callable[[str], Iterator[Edit]], ...] = (
    _decode_escapes,
    _normalize_homoglyphs,
    _collapse_letter_spacing,
    _normalize_bare_at,
    _normalize_obfuscated_separators,
    _strip_email_accents,
    _expand_repeated_digits,
    _normalize_lookalike_digits,
    _normalize_spelled_digits,
)
