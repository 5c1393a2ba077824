"""Test deliveries that are partially uploaded or resent to the same path. All rows are synthetic."""

import os
import time
from datetime import datetime

import pytest

from feedworks.frames import create_local_df
from feedworks.loads.journal import LoadJournal
from feedworks.loads.ledger import import_ledger
from feedworks.loads.loader import Loader
from feedworks.sources.arrivals import ArrivalLog
from feedworks.streaming.ingest import ingest_pending_files
from tests.support.contacts import (
    CONTACTS,
    EXPECTED_NAMES,
    assert_loaded,
    column,
    write_delivery,
    make_file_content,
    make_landed_source,
)

FIRST_VERSION = make_file_content(["0921|old", "|nobody", *["0922|older"] * 8])


class FailingJournal(LoadJournal):
    def record(self, entries):
        raise ConnectionError


@pytest.fixture
def new_loader(warehouse, lookups, cipher):
    return lambda **kwargs: Loader(warehouse, [CONTACTS], lookups, cipher, **kwargs)


def test_resent_archive_replaces_existing_rows_once_readable(
    spark, warehouse, new_loader, tmp_path
):
    replacing_loader = new_loader(replace_resent=True, paths_per_batch=1)
    write_delivery(tmp_path, "t1.csv")
    archive_path = write_delivery(tmp_path, "t2.zip", FIRST_VERSION)
    new_loader().load_files(make_landed_source(spark, tmp_path))
    original_names = column(warehouse, "contacts", "fullname")
    assert "Old" in original_names

    archive_path.write_bytes(b"deliberately not a zip")
    replacing_loader.load_files(make_landed_source(spark, tmp_path))
    write_delivery(tmp_path, "t2.zip")
    new_loader().load_files(make_landed_source(spark, tmp_path))
    assert column(warehouse, "contacts", "fullname") == original_names

    replacing_loader.load_files(make_landed_source(spark, tmp_path))
    assert_loaded(warehouse, files=3)
    replacing_loader.load_files(make_landed_source(spark, tmp_path))
    assert warehouse.read("pending_files").isEmpty()


def test_loading_newer_file_version_discards_rows_from_interrupted_load(
    spark, warehouse, new_loader, tmp_path
):
    write_delivery(tmp_path, "t1.csv", FIRST_VERSION)
    with pytest.raises(ConnectionError):
        new_loader(journal=FailingJournal(warehouse)).load_files(
            make_landed_source(spark, tmp_path)
        )
    write_delivery(tmp_path, "t1.csv")
    new_loader().load_files(make_landed_source(spark, tmp_path))
    assert_loaded(warehouse, files=1)


def test_path_from_imported_ledger_is_never_replaced(
    spark, warehouse, new_loader, tmp_path
):
    ledger_entry = (f"file:{write_delivery(tmp_path, 't1.csv')}", datetime(2022, 2, 1))
    import_ledger(
        warehouse,
        create_local_df(
            spark, [ledger_entry], "filedir string, process_datetime timestamp_ntz"
        ),
    )
    new_loader(replace_resent=True).load_files(make_landed_source(spark, tmp_path))
    assert warehouse.read("contacts").isEmpty()


def test_streaming_ingest_reloads_file_loaded_mid_upload(
    spark, warehouse, new_loader, tmp_path
):
    loader = new_loader(replace_resent=True)
    landing_dir = tmp_path / "landing"
    write_delivery(landing_dir, "t1.csv", make_file_content(["0911|an", "0912|bi"]))
    arrival_log = ArrivalLog(
        spark, f"{tmp_path}/log", {CONTACTS.name: str(landing_dir)}
    )
    arrival_log.discover()
    loader.load_files(make_landed_source(spark, landing_dir))
    assert column(warehouse, "contacts", "fullname") == ["An", "Bi"]
    write_delivery(landing_dir, "t1.csv")
    ingest_pending_files(arrival_log, loader)
    assert column(warehouse, "contacts", "fullname") == EXPECTED_NAMES
    assert_loaded(warehouse, files=1)


def test_file_is_discovered_only_after_quiet_period(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    uploading_path, finished_path, future_dated_path = (
        write_delivery(landing_dir, name) for name in ("t1.csv", "t2.csv", "t3.csv")
    )
    os.utime(finished_path, (0, time.time() - 700))
    os.utime(future_dated_path, (0, time.time() + 86_400))
    arrival_log = ArrivalLog(
        spark, f"{tmp_path}/log", {CONTACTS.name: str(landing_dir)}, quiet_seconds=600
    )
    assert [arrival_log.discover(), arrival_log.discover()] == [2, 0]
    os.utime(uploading_path, (0, time.time() - 601))
    assert arrival_log.discover() == 1
