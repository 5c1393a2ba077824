"""Entity resolution: merge registrations and collected records into one master record per person.

Two observations match if the weights of their matching attributes reach a threshold. There is no pairwise scoring.
Each attribute combination that reaches the threshold is hashed into a link key, and each connected component of
observations that share link keys is one person. The cost is linear in the observations, regardless of value skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions.dates import day_first_date
from feedworks.functions.text import comparable_name_key, scrub, title_case
from feedworks.functions.tokens import Cipher
from feedworks.operators.addresses import Gazetteer, standard_address
from feedworks.operators.identity import with_id_number
from feedworks.operators.joins import lookup_join
from feedworks.operators.linking import find_components_by_link_key
from feedworks.operators.phones import with_phone
from feedworks.sources.lookups import Prefixes
from feedworks.workspace import checkpoint, materialize_as_parquet

# Match weight per attribute. ``name_variant`` is a fuzzy name match that allows one typo. An ID plus only a birthday
# or a ward stays below the threshold, because dealers enter their own ID for customers who share those attributes.
MATCH_WEIGHTS = {
    "idcard": 5,
    "phone_number": 4,
    "name_key": 4,
    "name_variant": 3,
    "birthday": 2,
    "ward": 2,
}
MATCH_THRESHOLD = 8

_IDENTIFIER_COLUMNS = ("phone_number", "idcard")
_ATTRIBUTE_COLUMNS = ("phone_number", "idcard", "fullname", "dob", "address")


def build_person_observations(
    history_df: DataFrame, records_df: DataFrame, prefixes: Prefixes, cipher: Cipher
) -> DataFrame:
    """Return both tables' distinct person attributes in warehouse format, with a row count per source."""
    collected_df = (
        records_df.transform(with_phone, "phone", prefixes, strict="phone")
        .transform(with_id_number, "id_no", prefixes, number="id_no")
        .select(
            cipher.tokenize("phone").alias("phone_number"),
            cipher.tokenize("id_no").alias("idcard"),
            title_case(scrub("fullname")).alias("fullname"),
            day_first_date(scrub("birth_date")).alias("dob"),
            scrub("address").alias("address"),
            F.lit(True).alias("is_collected"),
        )
    )
    combined_df = history_df.select(
        *_ATTRIBUTE_COLUMNS, F.lit(False).alias("is_collected")
    ).unionByName(collected_df)
    return combined_df.groupBy(*_ATTRIBUTE_COLUMNS).agg(
        F.expr("count_if(not is_collected) as registrations"),
        F.expr("count_if(is_collected) as collected_records"),
    )


def resolve_identities(
    observations_df: DataFrame, gazetteer: Gazetteer, placeholders: Sequence[str] = ()
) -> DataFrame:
    """Add a numeric ``person`` ID to the output of :func:`build_person_observations` and standardize its addresses.

    ``placeholders`` are the tokens of dummy IDs and phone numbers. Like the common default birth date of 1 January,
    they are ignored for matching but retained in the output.
    """
    observations_df = observations_df.withColumn(
        "fingerprint", F.md5(F.to_json(F.struct(*_ATTRIBUTE_COLUMNS)))
    )
    profiles_df = materialize_as_parquet(
        gazetteer.split(observations_df, "address", "parts")
        .withColumns(
            {
                "node": F.monotonically_increasing_id(),
                "name_key": comparable_name_key("fullname"),
                "birthday": F.expr("if(dayofyear(dob) > 1, dob, null)"),
                "address": standard_address("parts"),
                "ward": F.when(F.isnotnull("parts.ward"), standard_address("parts")),
            }
        )
        .drop("parts")
    )
    masked_df = profiles_df.withColumns(
        {
            name: F.when(~F.col(name).isin(*placeholders), F.col(name))
            for name in _IDENTIFIER_COLUMNS
        }
    )
    components_df = find_components_by_link_key(
        _build_exact_link_keys(masked_df).unionByName(_build_fuzzy_link_keys(masked_df))
    )
    resolved_df = profiles_df.join(components_df, "node", "left").withColumn(
        "person", F.coalesce("component", "node")
    )
    return resolved_df.select("person", "ward", *observations_df.columns)


def build_master_records(
    resolved_df: DataFrame, placeholders: Sequence[str] = ()
) -> DataFrame:
    """Return one row per person from :func:`resolve_identities`, with the most frequent value of each attribute.

    Ward-level addresses take precedence over partial ones, and real IDs over ``placeholders``. ``person_key`` is
    a hash that does not depend on partitioning.
    """
    is_preferred = F.when(F.col("detail") == "address", F.isnotnull("ward")).otherwise(
        ~F.col("value").isin(*placeholders)
    )
    value_counts_df = (
        resolved_df.withColumns(
            {
                "dob": F.expr("string(dob)"),
                "votes": F.expr("registrations + collected_records"),
            }
        )
        .unpivot(
            ["person", "ward", "votes"], list(_ATTRIBUTE_COLUMNS), "detail", "value"
        )
        .filter("value is not null")
        .groupBy("person", "detail", "value")
        .agg(F.bool_or(is_preferred).alias("preferred"), F.sum("votes").alias("votes"))
    )

    def select_best_value(attribute: str) -> Column:
        return F.max(
            F.when(
                F.col("detail") == attribute, F.struct("preferred", "votes", "value")
            )
        )["value"]

    best_values_df = value_counts_df.groupBy("person").agg(
        select_best_value("fullname").alias("fullname"),
        select_best_value("dob").cast("date").alias("dob"),
        select_best_value("idcard").alias("idcard"),
        select_best_value("address").alias("standard_address"),
        F.expr("count_if(detail = 'phone_number') as numbers"),
    )
    totals_df = resolved_df.groupBy("person").agg(
        F.min("fingerprint").alias("person_key"),
        F.sum("registrations").alias("registrations"),
        F.sum("collected_records").alias("collected_records"),
    )
    master_df = totals_df.join(best_values_df, "person", "left").fillna({"numbers": 0})
    return master_df.select(
        "person_key",
        *best_values_df.drop("person").columns,
        "registrations",
        "collected_records",
    )


def derive_match_rules() -> list[tuple[str, ...]]:
    """Return the minimal attribute sets that reach the threshold. A name counts once, as an exact or fuzzy match."""
    rules = []
    for size in range(1, len(MATCH_WEIGHTS) + 1):
        for attributes in combinations(MATCH_WEIGHTS, size):
            weights = [MATCH_WEIGHTS[name] for name in attributes]
            is_minimal = sum(weights) >= MATCH_THRESHOLD > sum(weights) - min(weights)
            if is_minimal and not {"name_key", "name_variant"} <= set(attributes):
                rules.append(attributes)
    return rules


def _build_exact_link_keys(profiles_df: DataFrame) -> DataFrame:
    rules = [rule for rule in derive_match_rules() if "name_variant" not in rule]
    return profiles_df.select(
        "node", F.explode(F.array(*map(_hash_link_key, rules))).alias("tie")
    )


def _build_fuzzy_link_keys(profiles_df: DataFrame) -> DataFrame:
    """Build link keys for names one typo apart, i.e. equal after deleting at most one character from each.

    Exact link keys already cover identical names, so variants are generated for only one observation per name, and
    only if its blocking key (``block``, the rule's other attributes) has multiple names.
    """
    rules = [rule for rule in derive_match_rules() if "name_variant" in rule]
    blocking_keys = (
        _hash_link_key([name for name in rule if name != "name_variant"])
        for rule in rules
    )
    names_df = checkpoint(
        profiles_df.select(
            "node", "name_key", F.explode(F.array(*blocking_keys)).alias("block")
        )
        .dropna()
        .groupBy("block", "name_key")
        .agg(F.min("node").alias("node"))
    )
    multi_name_blocks_df = checkpoint(
        names_df.groupBy("block").count().filter("count > 1")
    )
    return (
        lookup_join(names_df, multi_name_blocks_df, ["block"], "left_semi")
        .selectExpr("*", "explode(sequence(1, length(name_key) + 1)) as typo")
        .selectExpr("*", "overlay(name_key placing '' from typo for 1) as name_variant")
        .select("node", _hash_link_key(["block", "name_variant"]).alias("tie"))
    )


def _hash_link_key(details: Sequence[str]) -> Column:
    """Return a 128-bit hash of the given columns' names and values, or null if any value is null."""
    all_not_null = " and ".join(f"{name} is not null" for name in details)
    hash_parts = (
        F.xxhash64(F.lit(f"{part} {' '.join(details)}"), *details).alias(part)
        for part in ("high", "low")
    )
    return F.when(F.expr(all_not_null), F.struct(*hash_parts))
