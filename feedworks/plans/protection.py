"""Queries for identifier encryption, decryption and key rotation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedworks.frames import repartition_small_scan
from feedworks.functions.tokens import Cipher
from feedworks.loads.maintenance import rotate_key
from feedworks.operators import cleaning
from feedworks.plans.defaults import NEXT_SAMPLE_KEY, SAMPLE_KEY
from feedworks.schemas import SUBSCRIBERS
from feedworks.sinks.warehouse import Warehouse
from feedworks.sources.tables import read_table


def encrypt_columns(
    spark: SparkSession, data_dir: str, key: str = SAMPLE_KEY
) -> DataFrame:
    """Encrypt the identifiers of the collected records into deterministic tokens that can be used as join keys."""
    id_columns = ["phone", "id_no", "insurance_no"]
    records = read_table(spark, data_dir, "person_records").select(
        "record_id", *id_columns
    )
    return cleaning.encrypt_columns(records, id_columns, Cipher(spark, key))


def decrypt_columns(
    spark: SparkSession, data_dir: str, key: str = SAMPLE_KEY
) -> DataFrame:
    """Decrypt the identifiers of Beta's subscribers and count the corrupt tokens in each row."""
    id_columns = ["msisdn", "id_no"]
    subscribers = read_table(spark, data_dir, "subscriber_dump").select(
        "row_id", *id_columns
    )
    return cleaning.decrypt_columns(subscribers, id_columns, Cipher(spark, key))


def rotate_token_key(
    spark: SparkSession,
    data_dir: str,
    key: str = SAMPLE_KEY,
    new_key: str = NEXT_SAMPLE_KEY,
) -> DataFrame:
    """Re-encrypt the subscriber table with a new key, separating out undecryptable rows, and return the new tokens."""
    warehouse = Warehouse.scratch(spark, "rotated")
    history = repartition_small_scan(read_table(spark, data_dir, "subscriber_history"))
    rotate_key(
        warehouse,
        SUBSCRIBERS,
        history,
        ["phone_number", "idcard"],
        Cipher(spark, key),
        Cipher(spark, new_key),
    )
    return warehouse.read(SUBSCRIBERS.name).select(
        "phone_number", "idcard", "carrier", "import_month"
    )
