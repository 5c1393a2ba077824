"""Standardize the text, dates, codes and keys of raw tables. Every query is a single scan without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedworks.functions import codes, dates, text
from feedworks.loads.carriers import standardize_labels
from feedworks.operators.cleaning import parse_dates, scrub_columns
from feedworks.operators.identity import (
    insurance_number,
    normalize_id_lenient,
    normalize_insurance_number_lenient,
    with_id_number,
)
from feedworks.operators.phones import with_lenient_phone, with_phone
from feedworks.sources.lookups import Lookups
from feedworks.sources.tables import read_table


def scrub_nulls(
    spark: SparkSession, data_dir: str, extra_placeholders: tuple[str, ...] = ()
) -> DataFrame:
    """Trim the string columns of the person records and replace placeholder values with null."""
    records_df = read_table(spark, data_dir, "person_records").drop(
        "captured_at", "is_owner"
    )
    return scrub_columns(records_df, extra_placeholders=extra_placeholders)


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip punctuation and spreadsheet decimal suffixes such as ``.0`` from the person records' key columns."""
    key_cols = (
        text.strip_punctuation(text.scrub(name)).alias(name)
        for name in ("phone", "id_no", "insurance_no")
    )
    return read_table(spark, data_dir, "person_records").select("record_id", *key_cols)


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the names, addresses and ID issuing offices of Beta's subscribers to title case."""
    source_columns = {
        "fullname": "name",
        "address": "address",
        "idcard_address": "noi_cap",
    }
    title_cased_cols = (
        text.title_case(text.scrub(source)).alias(name)
        for name, source in source_columns.items()
    )
    return read_table(spark, data_dir, "subscriber_dump").select(
        "row_id", *title_cased_cols
    )


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the spelling of nationality, SIM type, package and sales channel for Beta's subscribers."""
    labels_df = read_table(spark, data_dir, "subscriber_dump").selectExpr(
        "row_id",
        "quoc_tich as nationality",
        "cong_nghe_tb as sim_type",
        "ma_goi_cuoc as package_type",
        "source",
    )
    return standardize_labels(scrub_columns(labels_df))


def name_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a join key from each person record's name, ignoring accents, spaces and case."""
    records_df = read_table(spark, data_dir, "person_records")
    return records_df.select("record_id", text.name_key("fullname").alias("name_key"))


def parse_day_first_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse mixed-format birth dates, flagging non-null values that cannot be parsed."""
    return (
        read_table(spark, data_dir, "person_records")
        .transform(scrub_columns, ["birth_date"])
        .withColumn("dob", dates.day_first_date("birth_date"))
        .selectExpr(
            "record_id", "dob", "birth_date is not null and dob is null as unreadable"
        )
    )


def parse_compact_dates(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse the fixed-format dates and month labels of Beta's subscribers. ``strict`` fails on unparseable values."""
    raw_dates_df = read_table(spark, data_dir, "subscriber_dump").selectExpr(
        "row_id",
        "birth_date as dob",
        "ngay_cap as idcard_issuedate",
        "active_date",
        "update_date",
        "import_month",
    )
    parsers = dict.fromkeys(
        ["dob", "idcard_issuedate", "active_date"], dates.compact_date
    )
    parsers |= {"update_date": dates.compact_month, "import_month": dates.month_label}
    return parse_dates(raw_dates_df, parsers, strict)


def normalize_person_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the person records' free-text pay type, gender and birth year to standard codes."""
    return scrub_columns(read_table(spark, data_dir, "person_records")).select(
        "record_id",
        codes.pay_type("pay_type").alias("pay_type"),
        codes.gender("gender").alias("gender"),
        codes.birth_year("birth_year").alias("birthyear"),
    )


def standardize_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert phone numbers to international format and classify each as mobile, landline or unknown."""
    records_df = read_table(spark, data_dir, "person_records")
    prefixes = Lookups(spark, data_dir).prefixes
    standardized_df = with_phone(
        records_df,
        "phone",
        prefixes,
        number="phone_number",
        strict="strict_number",
        line_type="sub_type",
    )
    return standardized_df.select(
        "record_id", "phone_number", "strict_number", "sub_type"
    )


def standardize_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify and repair the person records' ID numbers, setting invalid ones to null."""
    records_df = read_table(spark, data_dir, "person_records")
    prefixes = Lookups(spark, data_dir).prefixes
    standardized_df = with_id_number(
        records_df,
        "id_no",
        prefixes,
        code="id_code",
        number="idcard",
        document_type="idcard_type",
    )
    return standardized_df.select("record_id", "id_code", "idcard", "idcard_type")


def classify_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ID number's classification code, with the label that back-office staff use for it."""
    records_df = read_table(spark, data_dir, "person_records")
    prefixes = Lookups(spark, data_dir).prefixes
    classified_df = with_id_number(
        records_df,
        "id_no",
        prefixes,
        code="id_code",
        label="label",
        document_type="idcard_type",
    )
    return classified_df.select("record_id", "id_code", "label", "idcard_type")


def standardize_insurance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-pad social insurance numbers to ten digits. Invalid values are kept in ``insurance`` only."""
    return read_table(spark, data_dir, "person_records").select(
        "record_id",
        insurance_number("insurance_no", keep_invalid=True).alias("insurance"),
        insurance_number("insurance_no").alias("strict_insurance"),
    )


def standardize_keys_lenient(
    spark: SparkSession, data_dir: str, keep_invalid: bool = False
) -> DataFrame:
    """Standardize phone, ID and insurance numbers with the length-only rules that analysts use for ad hoc joins."""
    records_df = read_table(spark, data_dir, "person_records")
    prefixes = Lookups(spark, data_dir).prefixes
    phones_df = with_lenient_phone(
        records_df,
        "phone",
        prefixes,
        international="phone_intl",
        local="phone_local",
        keep_invalid=keep_invalid,
    )
    return phones_df.select(
        "record_id",
        "phone_intl",
        "phone_local",
        normalize_id_lenient("id_no", keep_invalid).alias("idcard"),
        normalize_insurance_number_lenient("insurance_no", keep_invalid).alias(
            "insurance"
        ),
    )
