"""Parse free-text addresses into ward, district and province using a gazetteer."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions.text import (
    literal_alternation,
    regexp_extract_or_null,
    fold_accents,
    folded,
    map_lookup,
    words,
)
from feedworks.operators.joins import broadcast_join, fits_broadcast, salted_join
from feedworks.sources.lookups import collect_code_list

ADDRESS_LEVELS = ("province", "district", "ward")


class Gazetteer:
    """Reference data of place names that addresses are matched against.

    ``spellings`` has ``spelling, province`` and ``places`` has ``province, district, ward``. A name matches when
    its words occur consecutively, ignoring case, accents and separators. At each level, matches are ranked by most
    words, then rightmost position, then ascending name. A district must belong to the matched province and appear
    to its left; the same applies to a ward and its district.
    """

    def __init__(self, spellings: DataFrame, places: DataFrame):
        self.spellings = spellings
        self.places = places

    def split(
        self, df: DataFrame, address_col: Column | str, output_col: str
    ) -> DataFrame:
        """Add the struct column ``output_col`` with ``ward, district, province``. Unmatched levels are null.

        Each row is joined to a small array of its parent's child places, which avoids an explode and regroup.
        The gazetteer's size is checked once; if it is too large to broadcast, the joins are salted.
        """
        province_phrase = F.coalesce(
            *(
                regexp_extract_or_null("_rest", pattern, 0)
                for pattern in self._province_patterns
            )
        )
        matched_df = (
            df.withColumn("_rest", _reverse_folded_text(address_col))
            .withColumn("_phrase", province_phrase)
            .withColumns(
                {
                    "_province": map_lookup(F.col("_phrase"), self._provinces),
                    "_rest": _remainder_after("_phrase"),
                }
            )
        )
        for depth, level in enumerate(ADDRESS_LEVELS[1:], start=1):
            join_keys = [f"_{parent}" for parent in ADDRESS_LEVELS[:depth]]
            children_df = self._children(ADDRESS_LEVELS[:depth], level).toDF(
                *join_keys, "_children"
            )
            join_fn = broadcast_join if self._fits_broadcast else salted_join
            matched_df = (
                join_fn(matched_df, children_df, join_keys, "left")
                .withColumn("_best", _best_child())
                .withColumns(
                    {
                        f"_{level}": F.col("_best.name"),
                        "_rest": _remainder_after("_best.phrase"),
                    }
                )
                .drop("_children")
            )
        parts = F.struct(
            *(F.col(f"_{level}").alias(level) for level in reversed(ADDRESS_LEVELS))
        )
        return matched_df.select(*df.columns, parts.alias(output_col))

    @cached_property
    def _provinces(self) -> dict[str, str]:
        phrases_df = self.spellings.select(
            _reverse_folded_text("spelling").alias("phrase"), "province"
        )
        return {
            row.phrase: row.province
            for row in reversed(collect_code_list(phrases_df, "province"))
            if row.phrase.strip()
        }

    @property
    def _province_patterns(self) -> list[str]:
        """One regex per word count, longest first."""
        by_word_count = defaultdict(list)
        for phrase in sorted(self._provinces):
            by_word_count[len(phrase.split())].append(phrase.lstrip())
        return [
            f" {_build_trie_pattern(by_word_count[count])}"
            for count in sorted(by_word_count, reverse=True)
        ] or [literal_alternation([])]

    @cached_property
    def _fits_broadcast(self) -> bool:
        return fits_broadcast(self.places.select(*ADDRESS_LEVELS))

    def _children(self, parent_levels: Sequence[str], level: str) -> DataFrame:
        """Collect the set of places at ``level`` for each parent, typically about a dozen."""
        child = F.struct(
            F.size(words(level)).alias("words"),
            _reverse_folded_text(level).alias("phrase"),
            F.col(level).alias("name"),
        )
        children_df = self.places.select(*parent_levels, child.alias("child"))
        return children_df.groupBy(*parent_levels).agg(
            F.expr("collect_set(child) filter (where child.words > 0)")
        )


def standard_address(parts_col: str) -> Column:
    """Format an address struct as ``ward, district, province``, skipping null levels. Return null if all are null."""
    return F.expr(
        f"nullif(concat_ws(', ', {parts_col}.ward, {parts_col}.district, {parts_col}.province), '')"
    )


def compare_address_levels(left_col: str, right_col: str) -> Column:
    """Return whether two parsed addresses match at each of the :data:`ADDRESS_LEVELS`, ignoring accents."""

    def is_same_place(left: Column, right: Column) -> Column:
        return F.coalesce(fold_accents(left) == fold_accents(right), F.lit(False))

    return F.zip_with(
        *(
            F.array(*(f"{parts_col}.{level}" for level in ADDRESS_LEVELS))
            for parts_col in (left_col, right_col)
        ),
        is_same_place,
    )


def _reverse_folded_text(text: Column | str) -> Column:
    """Normalize text to space-padded, folded words and reverse it, so a search finds the rightmost phrase first."""
    return F.reverse(
        F.regexp_replace(
            F.concat(F.lit(" "), folded(text), F.lit(" ")), "[^a-z0-9]+", " "
        )
    )


def _build_trie_pattern(phrases: Sequence[str]) -> str:
    """Build a trie-based regex that matches any of the sorted ``phrases`` and scans shared prefixes only once."""
    if len(phrases) == 1:
        return phrases[0]
    by_first_char = groupby(phrases, lambda phrase: phrase[:1])
    branches = (
        char + _build_trie_pattern([phrase[1:] for phrase in group])
        for char, group in by_first_char
    )
    return f"(?:{'|'.join(branches)})"


def _remainder_after(phrase_col: str) -> Column:
    """Return the part of the reversed address ``_rest`` after a phrase, i.e. the words originally to its left."""
    return F.expr(
        f"substring(_rest, instr(_rest, {phrase_col}) + length({phrase_col}) - 1)"
    )


def _best_child() -> Column:
    matches = "filter(_children, c -> contains(_rest, c.phrase))"
    sort_key = "struct(-c.words as shortness, instr(_rest, c.phrase) as place, c.name as name, c.phrase as phrase)"
    return F.expr(f"array_min(transform({matches}, c -> {sort_key}))")
