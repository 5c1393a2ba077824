"""Fuzzy matching for addresses that exact parsing leaves incomplete due to typos, abbreviations or missing levels.

Each phrase (word n-gram) of an address is joined to the place names it matches exactly, approximately or as an
abbreviation. Each such match, called a mention, makes the gazetteer entries with that name candidates. A candidate's
score is the sum of its own and its parents' mention scores, minus a penalty for each unmentioned parent. A weak
mention, such as two initials, therefore counts only when its parents confirm it, and an omitted province is inferred
from the other two levels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.frames import (
    repartition_small_scan,
    get_shuffle_partitions,
    union_by_name,
    broadcast_or_checkpoint,
)
from feedworks.functions.text import folded, words
from feedworks.operators.addresses import ADDRESS_LEVELS, Gazetteer, standard_address
from feedworks.operators.joins import lookup_join, salted_join
from feedworks.operators.similar_names import MAX_EDITS, with_deletion_signatures
from feedworks.workspace import checkpoint

_EXACT_POINTS = 9
# Cost per edit, divided by the name's length because an edit changes a short name more than a long one.
_SLIP_COST = 21
# An abbreviation scores this value times the fraction of the name's characters it retains, minus one.
_ABBREVIATION_POINTS = 8

_UNMENTIONED_PENALTY = 3
_REVERSAL_PENALTY = 1
# A phrase that follows a house number is usually a street name.
_STREET_PENALTY = 5
# A name usually spans all the text between two separators, apart from an administrative level keyword.
_LOOSE_END_PENALTY = 1
_SEPARATOR_PENALTY = 3
# Full and abbreviated keywords for ward, commune, district, town, province and city.
_LEVEL_WORDS = "phuong|xa|quan|huyen|tran|tinh|pho|p|x|q|h|tx|tt|t|tp"
# The two-word terms for city, town and township, which are easily mistaken for short place names.
_LEVEL_TERMS = "thanhpho|thixa|thitran"
_LEVEL_TERM_PENALTY = 5

_HEAD_LETTERS = 4

_MIN_POINTS = 3
_MIN_CONFIDENCE = 0.5


def compute_place_popularity(
    addresses_df: DataFrame, gazetteer: Gazetteer
) -> DataFrame:
    """Count the rows per ward as ``residents``, based on exact parsing of ``address``."""
    parsed_df = gazetteer.split(
        addresses_df.groupBy("address").count(), "address", "parts"
    ).select("parts.*", "count")
    return broadcast_or_checkpoint(
        parsed_df.groupBy(*ADDRESS_LEVELS).agg(F.sum("count").alias("residents"))
    )


def repair(
    rows: DataFrame, gazetteer: Gazetteer, popularity_df: DataFrame
) -> DataFrame:
    """Add ``ward, district, province, standard_address, status, confidence`` to rows with an ``address``.

    ``status`` is ``exact`` if exact parsing finds all three levels, ``repaired`` if fuzzy matching finds more levels
    than exact parsing, and otherwise ``partial`` or ``unresolved``. Ties go to the most populous place, provided that
    its share of the tied places' residents, the ``confidence``, exceeds 0.5. ``confidence`` is 1 for exact matches and
    null for rows that could not be repaired.
    """
    parsed_df = gazetteer.split(rows.select("address").distinct(), "address", "plain")
    parsed_df = checkpoint(
        parsed_df.withColumn("address_id", F.monotonically_increasing_id())
    )
    incomplete_df = repartition_small_scan(
        parsed_df.filter("address is not null and plain.ward is null"), "address"
    )
    is_better = (F.col("confidence") > _MIN_CONFIDENCE) & (
        _count_matched_levels("guess") > _count_matched_levels("plain")
    )
    status = (
        F.when(F.isnotnull("plain.ward"), "exact")
        .when(is_better, "repaired")
        .when(F.isnotnull("plain.province"), "partial")
    )
    resolved_df = (
        parsed_df.join(
            _select_best_places(incomplete_df, gazetteer, popularity_df),
            "address_id",
            "left",
        )
        .withColumn("status", status)
        .selectExpr(
            "address",
            "if(status = 'repaired', guess, plain) as parts",
            "status",
            "case when status = 'repaired' then confidence when status = 'exact' then 1D end as confidence",
        )
    )
    return salted_join(rows, resolved_df, ["address"], "left").select(
        *rows.columns,
        "parts.*",
        standard_address("parts").alias("standard_address"),
        F.coalesce("status", F.lit("unresolved")).alias("status"),
        "confidence",
    )


def _count_matched_levels(parts_col: str) -> Column:
    return sum(
        F.isnotnull(f"{parts_col}.{level}").cast("int") for level in ADDRESS_LEVELS
    )


def _select_best_places(
    addresses_df: DataFrame, gazetteer: Gazetteer, popularity_df: DataFrame
) -> DataFrame:
    """Return the highest-scoring place per address as ``guess``, with its ``confidence`` among tied candidates."""
    district_mention = F.when(
        F.col("level") == "ward", _best_parent_mention("district", ["anchor"])
    )
    province_mention = F.when(
        F.col("level") != "province",
        _best_parent_mention("province", ["anchor", "district"]),
    )
    base_score = f"anchor.points - {_UNMENTIONED_PENALTY} * parent_levels"
    parent_bonuses = (
        f"coalesce({level}.points + {_UNMENTIONED_PENALTY}, 0)"
        for level in ("district", "province")
    )
    candidates_df = (
        _find_place_mentions(addresses_df, gazetteer)
        .withColumn("anchor", F.explode("mentions"))
        .join(
            _build_place_candidates(gazetteer, popularity_df),
            F.expr("anchor.level = level and anchor.name = name"),
        )
        .filter(
            f"{base_score} >= {_MIN_POINTS} or arrays_overlap(parent_names, array(place.district, place.province))"
        )
        .withColumn("district", district_mention)
        .withColumn("province", province_mention)
        .groupBy("address_id", "level", "place", "residents")
        .agg(F.max(F.expr(" + ".join([base_score, *parent_bonuses]))).alias("points"))
        .filter(F.col("points") >= _MIN_POINTS)
    )
    return (
        candidates_df.groupBy("address_id", "points")
        .agg(
            F.expr("max(struct(residents, place)).place as guess"),
            F.expr("max(residents) / sum(residents) as confidence"),
        )
        .groupBy("address_id")
        .agg(F.expr("max(struct(points, guess, confidence)) as best"))
        .select("address_id", "best.guess", "best.confidence")
    )


def _best_parent_mention(level: str, child_cols: Sequence[str]) -> Column:
    """Return the highest-scoring mention in ``parents`` that matches ``place`` at the given level.

    The mention must come after the mentions in ``child_cols`` or, with a penalty, before them.
    """
    start = F.array_min(F.array(*(f"{child}.first" for child in child_cols)))
    end = F.array_max(F.array(*(f"{child}.last" for child in child_cols)))

    def score_mention(mention: Column) -> Column:
        first, last = mention["first"], mention["last"]
        matches_place = (mention["level"] == level) & (
            mention["name"] == F.col(f"place.{level}")
        )
        score = mention["points"] - F.when(first > end, 0).otherwise(_REVERSAL_PENALTY)
        sort_fields = (
            score.alias("points"),
            (-last).alias("earliness"),
            first.alias("first"),
            last.alias("last"),
        )
        return F.when(
            matches_place & ((first > end) | (last < start)), F.struct(*sort_fields)
        )

    return F.array_max(F.transform("parents", score_mention))


def _find_place_mentions(addresses_df: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Collect the place names matched in each address, with each phrase's ``first`` and ``last`` word positions.

    District and province mentions are also collected in ``parents``. Each distinct phrase is looked up once.
    """
    names_df = checkpoint(_build_name_variants(gazetteer))
    max_sizes = names_df.selectExpr(
        "coalesce(max(size(words)), 0)", "coalesce(max(length(key)), 0)"
    ).first()
    phrases_df = _extract_phrases(
        addresses_df, *(size + MAX_EDITS for size in max_sizes)
    )
    matches_df = checkpoint(
        _fuzzy_match_phrases(_repartition_distinct_phrases(phrases_df), names_df)
    )
    mention = "struct(level, name, first, last, points - doubt as points)"
    return (
        lookup_join(phrases_df, matches_df, ["phrase"])
        .filter(f"points - doubt > -{_UNMENTIONED_PENALTY}")
        .groupBy("address_id")
        .agg(
            F.expr(
                f"collect_list({mention}) filter (where points > doubt) as mentions"
            ),
            F.expr(
                f"collect_list({mention}) filter (where level != 'ward') as parents"
            ),
            F.expr("collect_set(name) filter (where level != 'ward') as parent_names"),
        )
    )


def _build_name_variants(gazetteer: Gazetteer) -> DataFrame:
    """Return every spelling of each ``level`` and ``name``, tokenized as ``words`` and concatenated as ``key``."""
    lower_levels_df = gazetteer.places.unpivot(
        [], ["district", "ward"], "level", "name"
    )
    provinces_df = gazetteer.spellings.selectExpr(
        "'province' as level", "province as name", "spelling"
    )
    tokenized_df = union_by_name([lower_levels_df, provinces_df]).withColumn(
        "words", words(F.coalesce("spelling", "name"))
    )
    return (
        tokenized_df.selectExpr(
            "level", "name", "words", "array_join(words, '') as key"
        )
        .filter("key != ''")
        .distinct()
    )


def _extract_phrases(
    addresses_df: DataFrame, max_words: int, max_length: int
) -> DataFrame:
    """Extract concatenated word n-grams short enough to be a place name, with a context penalty in ``doubt``.

    Each row carries only a few words starting at ``first``, so the cost is linear in address length, not quadratic.
    """
    start_penalty = f"""
        case when place = 0 or get(separated, place - 1) or get(words, place - 1) rlike '^({_LEVEL_WORDS})$' then 0
             when get(words, place - 1) rlike '^[0-9]' then {_STREET_PENALTY} else {_LOOSE_END_PENALTY} end"""
    window_slices = ", ".join(
        f"slice({name}, place + 1, {max_words + 1}) as {name}"
        for name in ("words", "separated")
    )
    word_windows = f"transform(words, (word, place) -> struct(place + 1 as first, {start_penalty} as opening, {window_slices}))"
    splits_level_term = f"not separated[span - 1] and concat(words[span - 1], get(words, span)) rlike '^({_LEVEL_TERMS})$'"
    context_penalty = f"""
        opening + if(span = size(words) or separated[span - 1], 0, {_LOOSE_END_PENALTY})
        + if(phrase rlike '^({_LEVEL_TERMS})$' or {splits_level_term}, {_LEVEL_TERM_PENALTY}, 0)
        + if(array_contains(slice(separated, 1, span - 1), true), {_SEPARATOR_PENALTY}, 0)"""
    delimiters = F.regexp_extract_all(folded("address"), F.lit("[a-z0-9]+([^a-z0-9]*)"))
    return (
        addresses_df.select(
            "address_id", words("address").alias("words"), delimiters.alias("gaps")
        )
        .selectExpr(
            "address_id",
            "words",
            "transform(gaps, gap -> gap rlike '[,;()]') as separated",
        )
        .selectExpr("address_id", f"inline({word_windows})")
        .selectExpr(
            "*", f"explode(sequence(1, least({max_words}, size(words)))) as span"
        )
        .selectExpr("*", "array_join(slice(words, 1, span), '') as phrase")
        .filter(F.length("phrase") <= max_length)
        .selectExpr(
            "address_id",
            "first",
            "first + span - 1 as last",
            "phrase",
            f"{context_penalty} as doubt",
        )
    )


def _fuzzy_match_phrases(phrases_df: DataFrame, names: DataFrame) -> DataFrame:
    """Match phrases to names within two edits or by abbreviation, returning ``phrase, level, name, points``."""
    num_deletions = "length(key) - length(signature)"
    spellings_df = with_deletion_signatures(names, "key").filter(
        f"{_SLIP_COST} * ({num_deletions}) < {_EXACT_POINTS} * length(key)"
    )

    def build_initials_expr(operator: str) -> str:
        return f"array_join(transform(words, (word, place) -> if(place {operator} edge, left(word, 1), word)), '')"

    initials = f"transform(sequence(1, size(words)), edge -> array({build_initials_expr('<')}, {build_initials_expr('>=')}))"
    prefixes = "transform(sequence(1, length(key)), letters -> left(key, letters))"
    abbreviations_df = names.selectExpr(
        "*", f"explode(array_union(flatten({initials}), {prefixes})) as signature"
    )
    abbreviations_df = abbreviations_df.filter("length(signature) > 1").withColumn(
        "is_abbreviation", F.lit(True)
    )

    num_edits = "greatest(length(phrase), length(key)) - length(signature)"
    score = f"""if(is_abbreviation, {_ABBREVIATION_POINTS} * length(phrase) / length(key) - 1,
                    {_EXACT_POINTS} - {_SLIP_COST} * ({num_edits}) / length(key))"""
    signatures_df = checkpoint(
        union_by_name([spellings_df, abbreviations_df]).drop("words")
    )
    return (
        lookup_join(
            with_deletion_signatures(_plausible(phrases_df, signatures_df), "phrase"),
            signatures_df,
            ["signature"],
        )
        .filter(f"(is_abbreviation is null or signature = phrase) and {score} > 0")
        .groupBy("phrase", "level", "name")
        .agg(F.expr(f"int(rint(max({score}))) as points"))
    )


def _plausible(phrases_df: DataFrame, known: DataFrame) -> DataFrame:
    """Prefilter to phrases whose length and prefix are compatible with a ``known`` signature. No others can match.

    A phrase's signature count is quadratic in its length, whereas its prefix has only a few signatures.
    """
    prefix_expr = f"left(signature, {_HEAD_LETTERS}) as head"
    lengths_expr = f"explode(sequence(length(signature), length(signature) + {MAX_EDITS})) as letters"
    known_prefixes_df = checkpoint(
        known.selectExpr(prefix_expr, lengths_expr).distinct()
    )
    phrase_prefixes_df = phrases_df.selectExpr(
        "phrase", f"left(phrase, {_HEAD_LETTERS + MAX_EDITS}) as beginning"
    )
    probes_df = with_deletion_signatures(phrase_prefixes_df, "beginning").selectExpr(
        "phrase", prefix_expr, "length(phrase) as letters"
    )
    return _repartition_distinct_phrases(
        lookup_join(probes_df, known_prefixes_df, ["head", "letters"], "left_semi")
    )


def _repartition_distinct_phrases(rows: DataFrame) -> DataFrame:
    """Deduplicate phrases and spread them across all shuffle partitions.

    Spark would otherwise coalesce the small partitions, even though each row is exploded downstream.
    """
    return (
        rows.select("phrase")
        .distinct()
        .repartition(get_shuffle_partitions(rows), F.xxhash64("phrase"))
    )


def _build_place_candidates(
    gazetteer: Gazetteer, popularity_df: DataFrame
) -> DataFrame:
    """Return each ward, district and province as a ``place``, with ``level`` and ``name`` as join keys for mentions."""
    return broadcast_or_checkpoint(
        gazetteer.places.distinct()
        .join(popularity_df, list(ADDRESS_LEVELS), "left")
        .rollup(*ADDRESS_LEVELS)
        .agg(F.expr("sum(coalesce(residents, 0) + 1) as residents"))
        .filter("province is not null")
        .selectExpr(
            "struct(ward, district, province) as place",
            "nvl2(ward, 'ward', nvl2(district, 'district', 'province')) as level",
            "coalesce(ward, district, province) as name",
            "int(isnotnull(ward)) + int(isnotnull(district)) as parent_levels",
            "residents",
        )
    )
