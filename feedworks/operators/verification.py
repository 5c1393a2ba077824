"""Verify collected person records against the current registration of their phone number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions.dates import day_first_date
from feedworks.functions.text import comparable_name_key, scrub, title_case
from feedworks.functions.tokens import Cipher
from feedworks.operators.addresses import Gazetteer, compare_address_levels
from feedworks.operators.identity import with_id_number
from feedworks.operators.joins import salted_join
from feedworks.operators.phones import with_phone
from feedworks.operators.registrations import PRECEDENCE_COLUMNS
from feedworks.sources.lookups import Prefixes
from feedworks.workspace import checkpoint

# Two names match if they differ by at most one edit per this many characters of the longer name.
CHARACTERS_PER_TYPO = 5

# Registration columns required by verify_records.
VERIFIED_COLUMNS = ("carrier", "idcard", "fullname", "dob", "address")


def with_registration(
    records: DataFrame,
    registrations: DataFrame,
    prefixes: Prefixes,
    cipher: Cipher,
    keep_unpaired: bool = False,
    filter_first: bool = False,
) -> DataFrame:
    """Join each record to its current registration, added as the ``registered`` struct.

    The join key, ``phone_number``, is the token of the standardized ``phone``. The records are checkpointed to storage,
    so their plaintext identifiers are dropped first. If present, ``id_no`` is standardized and tokenized as ``idcard``.

    ``filter_first`` is passed to :func:`salted_join`. It helps when many registration columns are compared.
    """
    keyed = with_phone(records, "phone", prefixes, number="phone").withColumn(
        "phone_number", cipher.tokenize("phone")
    )
    if "id_no" in records.columns:
        keyed = with_id_number(keyed, "id_no", prefixes, number="id_no").withColumn(
            "idcard", cipher.tokenize("id_no")
        )
    # Checkpoint so that hot key detection and the join do not each recompute the standardization and encryption.
    keyed = checkpoint(keyed.drop("phone", "id_no", "insurance_no"))
    detail_columns = [
        name for name in PRECEDENCE_COLUMNS if name in registrations.columns
    ]
    lookup_df = registrations.select(
        "phone_number", F.struct(*detail_columns).alias("registered")
    )
    how = "left" if keep_unpaired else "inner"
    return salted_join(
        keyed,
        lookup_df,
        ["phone_number"],
        how,
        salt_by=["record_id"],
        filter_first=filter_first,
    )


def build_search_keys(
    records: DataFrame, prefixes: Prefixes, cipher: Cipher
) -> DataFrame:
    """Return each record's ``phone_number, idcard, fullname, dob`` in the subscriber table's storage format."""
    normalized = with_id_number(
        with_phone(records, "phone", prefixes, number="phone"),
        "id_no",
        prefixes,
        number="id_no",
    )
    return normalized.select(
        cipher.tokenize("phone").alias("phone_number"),
        cipher.tokenize("id_no").alias("idcard"),
        title_case(scrub("fullname")).alias("fullname"),
        day_first_date(scrub("birth_date")).alias("dob"),
    )


def with_name_agreement(
    pairs: DataFrame,
    first: Column | str,
    second: Column | str,
    characters_per_typo: int = CHARACTERS_PER_TYPO,
) -> DataFrame:
    """Add the edit ``distance``, ``similarity`` and ``is_match`` of two names, ignoring case, accents and spaces.

    All three are null if either name is missing or numeric.
    """
    max_length_sql = "greatest(length(_keys[0]), length(_keys[1]))"
    return (
        pairs.withColumn(
            "_keys", F.transform(F.array(first, second), comparable_name_key)
        )
        .withColumn("distance", F.expr("levenshtein(_keys[0], _keys[1])"))
        .withColumn("similarity", F.expr(f"1 - distance / {max_length_sql}"))
        .withColumn(
            "is_match", F.expr(f"{characters_per_typo} * distance <= {max_length_sql}")
        )
        .drop("_keys")
    )


def with_address_agreement(
    pairs: DataFrame, first: Column | str, second: Column | str, gazetteer: Gazetteer
) -> DataFrame:
    """Add the number of administrative levels on which two addresses match before the first mismatch.

    ``score`` counts from the province down and ``ward_first_score`` from the ward up.
    """

    def count_leading(matches: Column) -> Column:
        return F.array_position(F.array_append(matches, False), False).cast("int") - 1

    return (
        pairs.transform(gazetteer.split, first, "_first")
        .transform(gazetteer.split, second, "_second")
        .withColumn("_same", compare_address_levels("_first", "_second"))
        .withColumns(
            {
                "score": count_leading(F.col("_same")),
                "ward_first_score": count_leading(F.reverse("_same")),
            }
        )
        .drop("_first", "_second", "_same")
    )


def with_document_agreement(paired: DataFrame) -> DataFrame:
    """Add ``id_match`` and ``dob_match`` to the output of :func:`with_registration`; null if either side is missing."""
    matches = {
        "id_match": F.col("idcard") == F.col("registered.idcard"),
        "dob_match": day_first_date(scrub("birth_date")) == F.col("registered.dob"),
    }
    return paired.withColumns(matches)


def verify_records(
    records: DataFrame,
    registrations: DataFrame,
    prefixes: Prefixes,
    gazetteer: Gazetteer,
    cipher: Cipher,
) -> DataFrame:
    """Return each record's registration status and, if registered, its ID, birth date, name and address matches."""
    details = records.select(
        "record_id", "phone", "id_no", "birth_date", "fullname", "address"
    )
    compared = (
        with_registration(
            details,
            registrations,
            prefixes,
            cipher,
            keep_unpaired=True,
            filter_first=True,
        )
        .transform(with_name_agreement, "fullname", "registered.fullname")
        .transform(
            with_address_agreement,
            F.expr("nvl2(registered, address, null)"),
            "registered.address",
            gazetteer,
        )
        .transform(with_document_agreement)
    )
    status_sql = "if(phone_number is null, 'no_number', nvl2(registered, 'checked', 'unregistered'))"
    return compared.selectExpr(
        "record_id",
        f"{status_sql} as status",
        "registered.carrier",
        "id_match",
        "dob_match",
        "is_match as name_match",
        "nvl2(registered, score, null) as address_score",
    )
