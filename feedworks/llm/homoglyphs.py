"""Normalization of Unicode homoglyphs to the ASCII characters they resemble."""

from __future__ import annotations

import unicodedata

# Maps Cyrillic and Greek letters, Latin variants and punctuation (first line) to their ASCII lookalikes (second line).
_HOMOGLYPHS = dict(
    zip(
        "АВЕЅІЈКМНОРСТХУаеѕіјкморстхуһԁԛԝ" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικνορτυ" "ıɑɡ" "‐‑‒–—−。｡",
        "ABESIJKMHOPCTXYaesijkmopctxyhdqw" "ABEZHIKMNOPTYXaikvoptu" "iag" "------..",
        strict=True,
    )
)


def normalize_homoglyph(character: str) -> str:
    """Return a character's ASCII equivalent, or the character itself if it has none.

    Invisible format characters map to an empty string. In addition to the homoglyph table, this handles digits in any
    script and Unicode compatibility forms, such as full-width, circled and mathematical letters. Accented letters are
    treated as distinct letters and left unchanged.
    """
    if character in _HOMOGLYPHS:
        return _HOMOGLYPHS[character]
    if unicodedata.category(character) == "Cf":
        return ""
    if (digit := unicodedata.digit(character, None)) is not None:
        return str(digit)
    normalized = unicodedata.normalize("NFKC", character)
    return normalized if normalized.isascii() else character
