"""Fuzzy-match free-text addresses to provinces, tolerating aliases, missing accents and typos.

Spark splits each address into candidate phrases. Only the Ratcliff/Obershelp similarity, which Spark lacks,
is computed in Python, once per distinct phrase per task. There is no shuffle, so a load that resolves
provinces remains a single map stage regardless of address skew.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedworks.functions.text import folded, halve_double_spaces, trim
from feedworks.schemas import LONGEST_VALUE

MIN_SIMILARITY = 0.85
_MAX_PHRASES = 6
_MAX_PHRASE_WORDS = 3
_PHRASE_CACHE_SIZE = 1 << 18


def match_province(address: Column | str, aliases: Mapping[str, str]) -> Column:
    """Return the official province name for the first phrase, searching from the end, that fuzzy-matches an alias.

    ``aliases`` maps lowercase, unaccented spellings to official names.
    """

    @F.arrow_udf("string")
    def find_first_match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _build_province_matcher(aliases)
        for phrases in batches:
            matches = pa.nulls(len(phrases), pa.string())
            for position in range(_MAX_PHRASES):
                unmatched = pc.if_else(
                    matches.is_null(), pc.list_element(phrases, position), None
                ).dictionary_encode()
                provinces = pa.array(
                    [matcher(phrase) for phrase in unmatched.dictionary.to_pylist()],
                    pa.string(),
                )
                matches = pc.coalesce(matches, provinces.take(unmatched.indices))
            yield matches

    max_length = max(map(len, aliases.values()), default=0)
    return find_first_match(extract_candidate_phrases(address)).alias(
        "province", metadata={LONGEST_VALUE: max_length}
    )


def extract_candidate_phrases(address: Column | str) -> Column:
    """Return six phrases of up to three words, starting at the last word, the second-to-last word and so on."""
    normalized = trim(
        halve_double_spaces(folded(F.regexp_replace(address, r"\p{Punct}", " ")))
    )

    def build_phrases(text: Column) -> Column:
        suffixes = (
            F.substring_index(text, " ", -num_words)
            for num_words in range(1, _MAX_PHRASES + 1)
        )
        return F.array(
            *(F.substring_index(suffix, " ", _MAX_PHRASE_WORDS) for suffix in suffixes)
        )

    # Transforming a one-element array binds the text to a lambda variable, so it is normalized once for all phrases.
    return F.flatten(F.transform(F.array(normalized), build_phrases))


def _build_province_matcher(aliases: Mapping[str, str]) -> Callable[[str], str | None]:
    candidates = [(alias, len(alias), _char_bitmask(alias)) for alias in aliases]

    @lru_cache(maxsize=_PHRASE_CACHE_SIZE)
    def find_best_match(phrase: str) -> str | None:
        # The number of shared characters gives an upper bound on the similarity, which prunes nearly every alias.
        phrase_mask = _char_bitmask(phrase)
        phrase_length = len(phrase)
        scores = [
            (SequenceMatcher(None, alias, phrase, autojunk=False).ratio(), alias)
            for alias, alias_length, alias_mask in candidates
            if 2 * (alias_mask & phrase_mask).bit_count() + 1
            > MIN_SIMILARITY * (alias_length + phrase_length)
        ]
        similarity, best_alias = max(scores, default=(0, ""))
        return aliases[best_alias] if similarity >= MIN_SIMILARITY else None

    return find_best_match


def _char_bitmask(text: str) -> int:
    """Set one bit per character occurrence, so the overlap of two masks is an upper bound on shared characters."""
    mask, counts = 0, Counter()
    for char in text:
        bucket = ord(char) % 128
        mask |= 1 << (128 * counts[bucket] + bucket)
        counts[bucket] += 1
    return mask
