"""Shared input helpers for the built-in queries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from feedworks.frames import repartition_small_scan
from feedworks.functions.tokens import Cipher
from feedworks.loads.feed import Feed
from feedworks.loads.loader import Loader
from feedworks.operators.addresses import Gazetteer
from feedworks.operators.registrations import get_current_registrations
from feedworks.operators.verification import with_registration
from feedworks.plans.defaults import SAMPLE_KEY
from feedworks.sinks.warehouse import Warehouse
from feedworks.sources.lookups import Lookups
from feedworks.sources.tables import read_table


def collected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the collected person records, repartitioning a small scan to parallelize expensive per-row work."""
    return repartition_small_scan(
        read_table(spark, data_dir, "person_records"), "record_id"
    )


def read_registered_records(
    spark: SparkSession, data_dir: str, key: str, *columns: str
) -> DataFrame:
    """Inner join the collected records, optionally projected to ``columns``, to their current registrations."""
    registrations = get_current_registrations(
        read_table(spark, data_dir, "subscriber_history")
    )
    records = collected_records(spark, data_dir)
    prefixes = Lookups(spark, data_dir).prefixes
    projected = records.select("record_id", "phone", *columns) if columns else records
    return with_registration(projected, registrations, prefixes, Cipher(spark, key))


def read_gazetteer(spark: SparkSession, data_dir: str) -> Gazetteer:
    """Build a gazetteer from the province name and place tables in ``data_dir``."""
    return Gazetteer(
        read_table(spark, data_dir, "province_names"),
        read_table(spark, data_dir, "gazetteer"),
    )


def create_loader(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed], key: str = SAMPLE_KEY
) -> Loader:
    """Create a loader for ``feeds`` with the lookup tables in ``data_dir`` and an empty scratch warehouse."""
    return Loader(
        Warehouse.scratch(spark, "load"),
        feeds,
        Lookups(spark, data_dir),
        Cipher(spark, key),
    )
