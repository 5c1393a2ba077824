"""Look up the carriers of phone numbers in a directory with one sheet per carrier."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.frames import create_local_df, union_by_name
from feedworks.operators.phones import with_phone
from feedworks.sources.lookups import Prefixes

# Directory sheets that list invalid and duplicate numbers instead of a carrier's numbers.
NON_CARRIER_SHEETS = ("sai số", "trùng số")


def union_sheets(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, recording each row's source in ``sheet``. Missing columns are null."""
    return union_by_name(
        df.withColumn("sheet", F.lit(name)) for name, df in sheets.items()
    )


def build_carrier_directory(
    spark: SparkSession, sheets: Mapping[str, DataFrame], prefixes: Prefixes
) -> DataFrame:
    """Union the carrier sheets into one DataFrame with ``telco`` (the sheet name), ``raw`` and ``msisdn``."""
    carrier_sheets = {
        name: df
        for name, df in sheets.items()
        if name.lower() not in NON_CARRIER_SHEETS
    }
    dfs = [
        create_local_df(spark, [], "sheet string, msisdn string"),
        *([union_sheets(carrier_sheets)] if carrier_sheets else []),
    ]
    return with_phone(
        union_by_name(dfs).selectExpr("sheet as telco", "msisdn as raw"),
        "raw",
        prefixes,
        number="msisdn",
    )


def get_carrier_listings(directory_df: DataFrame, prefixes: Prefixes) -> DataFrame:
    """Return distinct pairs of normalized ``msisdn`` and ``telco`` from the ``msisdn, sheet`` rows of carrier sheets."""
    listings_df = directory_df.filter(~F.lower("sheet").isin(*NON_CARRIER_SHEETS))
    return (
        with_phone(listings_df, "msisdn", prefixes, number="msisdn")
        .selectExpr("msisdn", "sheet as telco")
        .distinct()
    )


def find_carriers(
    df: DataFrame, phone_col: str, directory_df: DataFrame, prefixes: Prefixes
) -> DataFrame:
    """Look up the carriers of each distinct non-null value in ``phone_col``.

    Return one ``raw, msisdn, telco`` row per matching carrier, with a null ``telco`` for unlisted numbers.
    """
    raw_phones_df = (
        df.select(F.col(phone_col).alias("raw")).filter("raw is not null").distinct()
    )
    normalized_df = with_phone(raw_phones_df, "raw", prefixes, number="msisdn")
    return normalized_df.join(
        get_carrier_listings(directory_df, prefixes), "msisdn", "left"
    ).select("raw", "msisdn", "telco")
