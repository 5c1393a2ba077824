"""Validation and normalization of identity document numbers and social insurance numbers."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions.text import (
    literal_alternation,
    normalize_identifier,
    regexp_extract_or_null,
    map_lookup,
    scrub,
)
from feedworks.functions.tokens import Cipher
from feedworks.sources.lookups import Prefixes

INVALID_ID = 8

# Maps an ID number's diagnostic code to its document type and the label shown to back-office staff.
ID_CLASSES = {
    1: ("CMND_9", "CMND"),
    2: ("CMND_9", "CMND 9 số có tỉnh"),
    3: ("CCCD_12", "CCCD/CMND 12 số"),
    4: ("PASSPORT_VN", "Hộ chiếu VN"),
    5: ("PASSPORT_NN", "Hộ chiếu nước ngoài"),
    6: ("CMND_9", "Nghi ngờ CMND mất 0"),
    7: ("CCCD_12", "Nghi ngờ CCCD/CMND 12 số mất 0"),
    INVALID_ID: ("unknown", "Không hợp lệ"),
}


def with_id_number(
    rows: DataFrame,
    source: str,
    prefixes: Prefixes,
    *,
    number: str | None = None,
    document_type: str | None = None,
    code: str | None = None,
    label: str | None = None,
    latest_birth_year: int = 2025,
) -> DataFrame:
    """Classify and normalize the ``source`` column, adding each output for which a column name is given.

    ``number`` is the ID with leading zeros dropped by spreadsheets restored and any three-letter province suffix
    removed, or null if invalid. ``code``, ``document_type`` and ``label`` follow :data:`ID_CLASSES`. A twelve-digit
    number encodes its holder's birth year, and is invalid if that year is after ``latest_birth_year``.
    """
    # The format mask replaces each digit with 9 and each letter with A.
    format_mask = F.translate(
        "_typed", string.digits + string.ascii_uppercase, "9" * 10 + "A" * 26
    )
    repair_sql = """
        case when _shape = repeat('9', 8) then lpad(_typed, 9, '0')
             when _shape in (repeat('9', 10), repeat('9', 11)) then lpad(_typed, 12, '0')
             when _shape = '999999999AAA' then substring(_typed, 1, 9)
             else _typed end"""
    classify_sql = f"""
        case when _shape = repeat('9', 9) and _valid_9 then 1
             when _shape = '999999999AAA' and _valid_9 then 2
             when _shape = repeat('9', 12) and _valid_12 then 3
             when _shape = 'A9999999' then 4
             when length(_shape) in (8, 9) and contains(_shape, '9') and contains(_shape, 'A') then 5
             when _shape = repeat('9', 8) and _valid_9 then 6
             when _shape in (repeat('9', 10), repeat('9', 11)) and _valid_12 then 7
             else {INVALID_ID} end"""
    future_years = literal_alternation(
        f"{year:02d}" for year in range(latest_birth_year % 100 + 1, 100)
    )
    validity_checks = {
        "_valid_9": F.rlike(
            "_repaired", F.lit(rf"\A{literal_alternation(prefixes.id9)}")
        ),
        "_valid_12": F.rlike(
            "_repaired",
            F.lit(
                rf"\A(?!\d{{3}}[2-9]{future_years}){literal_alternation(prefixes.id12)}"
            ),
        ),
    }
    types, labels = zip(*ID_CLASSES.values())
    output_columns = {
        number: F.expr(f"if(_code = {INVALID_ID}, null, _repaired)"),
        document_type: F.elt("_code", *map(F.lit, types)),
        code: F.col("_code"),
        label: F.elt("_code", *map(F.lit, labels)),
    }
    extra_zeros = r"(?:0(?=(?:\D*+\d){12}))*+"
    return (
        rows.withColumn(
            "_typed",
            F.upper(
                regexp_extract_or_null(
                    normalize_identifier(scrub(source)),
                    rf"\A{extra_zeros}([A-Za-z\d]*+)\z",
                )
            ),
        )
        .withColumn("_shape", format_mask)
        .withColumn("_repaired", F.expr(repair_sql))
        .withColumns(validity_checks)
        .withColumn("_code", F.expr(classify_sql))
        .withColumns({name: column for name, column in output_columns.items() if name})
        .drop("_typed", "_shape", "_repaired", *validity_checks, "_code")
    )


def insurance_number(text: Column | str, keep_invalid: bool = False) -> Column:
    """Normalize an insurance number to ten zero-padded digits followed by up to three uppercase letters.

    Letters are only valid after at least seven input digits. An invalid number returns null, or the scrubbed input
    if ``keep_invalid`` is set.
    """
    extracted = regexp_extract_or_null(
        normalize_identifier(scrub(text)), r"\A(\d++|\d{7,}+[A-Za-z]{1,3})\z"
    )
    padded = regexp_extract_or_null(
        F.concat(F.lit("0" * 10), extracted), r"\A0*(\d{10}[A-Za-z]*)\z"
    )
    return _fall_back_to_input(F.upper(padded), text, keep_invalid)


def normalize_id_lenient(text: Column | str, keep_invalid: bool = False) -> Column:
    """Normalize an ID by length only, zero-padding 7-9 significant digits to 9 and 10-12 to 12."""
    digits = _significant_digits(text)
    length = F.length(digits)
    width = F.when(length.between(7, 9), 9).when(length.between(10, 12), 12)
    return _fall_back_to_input(F.lpad(digits, width, "0"), text, keep_invalid)


def normalize_insurance_number_lenient(
    text: Column | str, keep_invalid: bool = False
) -> Column:
    """Normalize a digits-only insurance number by zero-padding it to ten digits. Longer numbers are not truncated."""
    padded = regexp_extract_or_null(
        F.concat(F.lit("0" * 10), _significant_digits(text)), r"\A0*(\d{10,})\z"
    )
    return _fall_back_to_input(padded, text, keep_invalid)


def count_id_mismatches(
    registrations: DataFrame, prefixes: Prefixes, cipher: Cipher
) -> DataFrame:
    """Count twelve-digit IDs whose birth year or province differs from the registration, per carrier and ID province.

    A twelve-digit ID starts with the issuing province's code, a century digit and the last two digits of the birth
    year. IDs are decrypted within the scan stage, which outputs only counts.
    """
    digits = F.col("digits")
    century = F.when(F.substring(digits, 4, 1) <= "1", 1900).otherwise(2000)
    id_birth_year = century + F.substring(digits, 5, 2).cast("int")
    province_pattern = literal_alternation(prefixes.id12)
    id_matches = F.regexp_extract_all(
        cipher.reveal("idcard"), F.lit(rf"\A(?={province_pattern})\d{{12}}\z"), 0
    )
    return (
        registrations.select(
            "carrier", "dob", "province", F.explode(id_matches).alias("digits")
        )
        .withColumn(
            "id_province",
            map_lookup(
                regexp_extract_or_null(digits, rf"\A({province_pattern})"),
                prefixes.id12,
            ),
        )
        .groupBy("carrier", "id_province")
        .agg(
            F.count("*").alias("registrations"),
            F.count_if(F.year("dob") != id_birth_year).alias("year_mismatches"),
            F.count_if(F.col("province") != F.col("id_province")).alias(
                "province_mismatches"
            ),
        )
    )


def _significant_digits(text: Column | str) -> Column:
    return regexp_extract_or_null(
        normalize_identifier(scrub(text)), r"\A(?=\d)0*+(\d*+)\z"
    )


def _fall_back_to_input(
    normalized: Column, text: Column | str, keep_invalid: bool
) -> Column:
    return F.coalesce(normalized, scrub(text)) if keep_invalid else normalized
