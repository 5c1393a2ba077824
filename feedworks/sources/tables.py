"""Schemas and readers for the Parquet tables in a data folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedworks import filesystem
from feedworks.schemas import BILLS, SUBSCRIBERS

TABLE_SCHEMAS = {
    "subscriber_history": SUBSCRIBERS.ddl,
    "bill_history": BILLS.ddl,
    "feed_files": (
        "file_id bigint, feed string, path string, file_name string, header string, import_month string, "
        "landed_at timestamp_ntz"
    ),
    "feed_lines": "file_id bigint, row_no bigint, line string",
    "subscriber_dump": (
        "row_id bigint, msisdn string, name string, birth_date string, quoc_tich string, loai_giay_to_tb string, "
        "id_no string, ngay_cap string, noi_cap string, address string, loai_thue_bao string, cong_nghe_tb string, "
        "ma_goi_cuoc string, active_date string, source string, update_date string, import_month string"
    ),
    "person_records": (
        "record_id bigint, captured_at timestamp_ntz, phone string, id_no string, insurance_no string, "
        "fullname string, gender string, birth_date string, birth_year string, address string, pay_type string, "
        "is_owner boolean"
    ),
    "carrier_directory": "msisdn string, sheet string",
    "run_log": "log_name string, line_no bigint, line string",
    "load_ledger": "filedir string, process_datetime timestamp_ntz",
    "number_prefixes": "list_no bigint, kind string, prefix string, replacement string, province string",
    "province_names": "spelling string, province string",
    "gazetteer": "province string, district string, ward string",
    "typed_addresses": "record_id bigint, address string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_all_tables(
    spark: SparkSession, folder: str, decode_name: Callable[[str], str] = str
) -> dict[str, DataFrame]:
    """Read every ``<name>.parquet`` in a folder, keyed by name. ``decode_name`` restores names encoded for storage."""
    stems = (
        name.removesuffix(".parquet")
        for name in filesystem.children(spark, folder)
        if name.endswith(".parquet")
    )
    return {
        decode_name(stem): spark.read.parquet(
            filesystem.escape_glob(f"{folder}/{stem}.parquet")
        )
        for stem in stems
    }
