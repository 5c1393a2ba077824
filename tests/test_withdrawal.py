"""Tests for withdrawing (rolling back) and reloading deliveries. All test data is synthetic."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from feedworks.frames import create_local_df
from feedworks.loads.journal import LoadJournal
from feedworks.loads.ledger import import_ledger
from feedworks.loads.loader import Loader
from feedworks.sinks.warehouse import Warehouse
from feedworks.sources.deliveries import LandedFileSource
from tests.support.contacts import (
    CONTACTS,
    EXPECTED_NAMES,
    assert_loaded,
    column,
    write_delivery,
    make_file_content,
    make_landed_source,
)


def get_data_files(warehouse):
    return {
        file
        for name in ("contacts", "quarantine", "load_ledger")
        for file in warehouse.read(name).inputFiles()
    }


def test_withdraw_removes_only_exact_paths_and_allows_reload(
    spark, loader, warehouse, tmp_path
):
    faulty_path = write_delivery(tmp_path / "a", "t1.zip")
    only_q2_path = write_delivery(tmp_path / "a", "t4.csv")
    write_delivery(tmp_path / "A", "t1.zip")
    write_delivery(tmp_path / "a", "t7.csv")
    loader.load_files(make_landed_source(spark, tmp_path))
    q3_files_before = {file for file in get_data_files(warehouse) if "2022Q3" in file}

    paths = [
        f"file:{faulty_path}",
        f"file:{only_q2_path}",
        f"file:{faulty_path}",
        "never delivered",
        None,
    ]
    loader.withdraw(paths)
    assert_loaded(warehouse, files=3)
    files_after = get_data_files(warehouse)
    loader.withdraw(paths)
    assert q3_files_before and q3_files_before <= files_after == get_data_files(
        warehouse
    )

    write_delivery(tmp_path / "a", "t4.csv", make_file_content(["0916|sửa"]))
    loader.load_files(make_landed_source(spark, tmp_path))
    assert column(warehouse, "contacts", "fullname") == sorted(
        [*EXPECTED_NAMES * 5, "Sửa"]
    )


@pytest.mark.parametrize("unchanged", ["quarantine", "load_ledger"])
def test_interrupted_withdrawal_keeps_ledger_entry_and_completes_on_retry(
    spark, loader, lookups, cipher, tmp_path, unchanged
):
    class FailingWarehouse(Warehouse):
        def replace(self, spec, rows, partitions=()):
            if spec.name == unchanged:
                raise ConnectionError
            super().replace(spec, rows, partitions)

    warehouse = loader.warehouse
    paths = [f"file:{write_delivery(tmp_path, 't1.csv')}"]
    loader.load_files(make_landed_source(spark, tmp_path))
    failing_warehouse = FailingWarehouse(
        spark, f"{warehouse.database}_dying", warehouse.location
    )
    with pytest.raises(ConnectionError):
        Loader(failing_warehouse, [CONTACTS], lookups, cipher).withdraw(paths)
    assert column(failing_warehouse, "load_ledger", "filedir") == paths
    loader.withdraw(paths)
    assert_loaded(warehouse, files=0)


def test_withdraw_removes_rows_from_load_that_failed_before_being_recorded(
    spark, loader, warehouse, lookups, cipher, tmp_path
):
    class FailingJournal(LoadJournal):
        def record(self, entries):
            raise ConnectionError

    path = write_delivery(tmp_path, "t1.csv")
    with pytest.raises(ConnectionError):
        Loader(
            warehouse, [CONTACTS], lookups, cipher, FailingJournal(warehouse)
        ).load_files(make_landed_source(spark, tmp_path))
    assert column(warehouse, "contacts", "fullname") == EXPECTED_NAMES
    loader.withdraw([f"file:{path}"])
    assert_loaded(warehouse, files=0)


def test_withdrawn_source_table_is_fully_reloaded(spark, loader, warehouse):
    source_df = create_local_df(
        spark,
        [(1, "0911", "an"), (2, "0912", "binh")],
        "id long, phone string, name string",
    )
    loader.load_table(CONTACTS.name, "2022/shop/t1", source_df, "id")
    loader.withdraw(["2022/shop/t1"])
    assert_loaded(warehouse, files=0)
    for row_count in (1, 2):
        loader.load_table(
            CONTACTS.name, "2022/shop/t1", source_df.limit(row_count), "id"
        )
    assert column(warehouse, "contacts", "row_no") == [1, 2]


def test_withdraw_does_not_affect_other_feed_with_same_path(
    spark, loader, warehouse, tmp_path
):
    path = write_delivery(tmp_path, "t1.csv")
    listing_df = make_landed_source(spark, tmp_path).listing.withColumn(
        "feed", F.explode(F.lit([CONTACTS.name, "other"]))
    )
    loader.with_feeds([CONTACTS, replace(CONTACTS, name="other")]).load_files(
        LandedFileSource(listing_df)
    )
    loader.withdraw([f"file:{path}"])
    assert_loaded(warehouse, files=1)
    assert column(warehouse, "load_ledger", "feed") == ["other"]


def test_withdraw_rejects_imported_delivery_without_row_lineage(
    spark, loader, warehouse
):
    entries_df = create_local_df(
        spark,
        [("old.csv", datetime(2020, 1, 1))],
        "filedir string, process_datetime timestamp_ntz",
    )
    import_ledger(warehouse, entries_df)
    with pytest.raises(ValueError, match="another loader"):
        loader.withdraw(["old.csv"])
    assert column(warehouse, "load_ledger", "filedir") == ["old.csv"]
