"""Queries that match collected records against places, carriers, registrations and each other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedworks.functions.provinces import match_province
from feedworks.functions.text import scrub, strip_punctuation
from feedworks.functions.tokens import Cipher
from feedworks.operators import address_repair, people
from feedworks.operators.addresses import standard_address
from feedworks.operators.carriers import get_carrier_listings, find_carriers
from feedworks.operators.enrichment import CachedBatchFunction
from feedworks.operators.identity import count_id_mismatches
from feedworks.operators.linking import cluster_phone_numbers
from feedworks.operators.registrations import get_current_registrations
from feedworks.operators.similar_names import find_near_duplicate_subscribers
from feedworks.operators.verification import (
    VERIFIED_COLUMNS,
    verify_records,
    with_address_agreement,
    with_name_agreement,
)
from feedworks.plans.defaults import PLACEHOLDER_TOKEN, SAMPLE_KEY
from feedworks.plans.inputs import (
    collected_records,
    read_gazetteer,
    read_registered_records,
)
from feedworks.sources.lookups import Lookups
from feedworks.sources.tables import read_table
from feedworks.workspace import new_scratch_path


def enrich_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the carriers of each distinct collected phone number in the carrier directory."""
    records = read_table(spark, data_dir, "person_records")
    directory = read_table(spark, data_dir, "carrier_directory")
    return find_carriers(records, "phone", directory, Lookups(spark, data_dir).prefixes)


def directory_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct standardized phone numbers in the directory's carrier sheets, each tagged with its sheet."""
    return get_carrier_listings(
        read_table(spark, data_dir, "carrier_directory"),
        Lookups(spark, data_dir).prefixes,
    )


def resolve_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the province of each collected address, tolerating aliases, missing accents and typos."""
    province = match_province(scrub("address"), Lookups(spark, data_dir).provinces)
    return collected_records(spark, data_dir).select(
        "record_id", province.alias("province")
    )


def split_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each collected address into ward, district and province, and add its standardized form."""
    parsed = read_gazetteer(spark, data_dir).split(
        collected_records(spark, data_dir), "address", "parts"
    )
    return parsed.select(
        "record_id", "parts.*", standard_address("parts").alias("standard_address")
    )


def repair_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each collected address, tolerating typos, abbreviations and missing administrative levels."""
    return _repaired(spark, data_dir, "person_records")


def repair_typed_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the same repair as :func:`repair_addresses` to the much noisier addresses entered manually by dealers."""
    return _repaired(spark, data_dir, "typed_addresses")


def score_address_pairs(
    spark: SparkSession, data_dir: str, key: str = SAMPLE_KEY
) -> DataFrame:
    """Score each record's address by how many levels match the address registered for its phone number."""
    pairs = read_registered_records(spark, data_dir, key, "address")
    scored = with_address_agreement(
        pairs, "address", "registered.address", read_gazetteer(spark, data_dir)
    )
    return scored.select("record_id", "score", "ward_first_score")


def match_name_pairs(
    spark: SparkSession, data_dir: str, key: str = SAMPLE_KEY
) -> DataFrame:
    """Fuzzy match each record's name against the name registered for its phone number."""
    pairs = read_registered_records(spark, data_dir, key, "fullname")
    compared = with_name_agreement(pairs, "fullname", "registered.fullname")
    return compared.select("record_id", "distance", "similarity", "is_match")


def verify_identity(
    spark: SparkSession, data_dir: str, key: str = SAMPLE_KEY
) -> DataFrame:
    """Verify each collected record against its phone number's current registration."""
    return verify_records(
        collected_records(spark, data_dir),
        get_current_registrations(
            read_table(spark, data_dir, "subscriber_history"), VERIFIED_COLUMNS
        ),
        Lookups(spark, data_dir).prefixes,
        read_gazetteer(spark, data_dir),
        Cipher(spark, key),
    )


def near_duplicate_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscribers with the same birth date and province whose names differ by one or two edits."""
    return find_near_duplicate_subscribers(
        read_table(spark, data_dir, "subscriber_history")
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group phone numbers into connected components linked by shared identity documents.

    The placeholder number is excluded because it would merge unrelated clusters.
    """
    return cluster_phone_numbers(
        read_table(spark, data_dir, "subscriber_history"), [PLACEHOLDER_TOKEN]
    )


def merge_person_records(
    spark: SparkSession,
    data_dir: str,
    key: str = SAMPLE_KEY,
    fillers: Sequence[str] = (PLACEHOLDER_TOKEN,),
) -> DataFrame:
    """Build one master record per person from the registrations and the collected records."""
    history = read_table(spark, data_dir, "subscriber_history")
    records = collected_records(spark, data_dir)
    observations = people.build_person_observations(
        history, records, Lookups(spark, data_dir).prefixes, Cipher(spark, key)
    )
    return people.build_master_records(
        people.resolve_identities(
            observations, read_gazetteer(spark, data_dir), fillers
        ),
        fillers,
    )


def id_consistency(
    spark: SparkSession, data_dir: str, key: str = SAMPLE_KEY
) -> DataFrame:
    """Count mismatches between the registration and the birth year and province encoded in its twelve-digit ID."""
    history = read_table(spark, data_dir, "subscriber_history")
    return count_id_mismatches(
        history, Lookups(spark, data_dir).prefixes, Cipher(spark, key)
    )


def enrich_batched(
    spark: SparkSession, data_dir: str, answers: str | None = None
) -> DataFrame:
    """Parse birth years with an all-or-nothing batch function, using a repair hook and a fallback value of -1.

    Results are cached in the ``answers`` directory, by default a new scratch path.
    """
    records = read_table(spark, data_dir, "person_records").select(
        "record_id", "birth_year"
    )
    year_parser = CachedBatchFunction(
        _parse_years, "int", answers or new_scratch_path(spark, "answers")
    )
    enriched = year_parser.enrich(
        records,
        "birth_year",
        repair=lambda text: strip_punctuation(scrub(text)),
        default=-1,
    )
    return enriched.drop("birth_year")


def _repaired(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Repair the addresses in ``table``, resolving ambiguous places by their frequency in registered addresses."""
    gazetteer = read_gazetteer(spark, data_dir)
    popularity = address_repair.compute_place_popularity(
        read_table(spark, data_dir, "subscriber_history"), gazetteer
    )
    records = read_table(spark, data_dir, table).select("record_id", "address")
    return address_repair.repair(records, gazetteer, popularity)


def _parse_years(texts: list[str]) -> list[int]:
    if not all(len(text) == 4 and text.isascii() and text.isdigit() for text in texts):
        raise ValueError("every text must be four digits")
    return [int(text) for text in texts]
