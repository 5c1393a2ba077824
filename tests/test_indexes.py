"""Check that secondary index lookups match a full table scan and skip unrelated files. All data is synthetic."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from feedworks.frames import create_local_df
from feedworks.loads.targets import get_storage_spec
from feedworks.plans import storage
from feedworks.plans.defaults import SUBSCRIBER_INDEXES
from feedworks.schemas import TableSpec
from feedworks.sinks.indexes import IndexedTable
from feedworks.sinks.warehouse import Warehouse
from tests.support import plain_rules as rules
from tests.support.aes import token
from tests.support.compare import assert_rows
from tests.support.contacts import (
    CONTACTS,
    write_delivery,
    make_file_content,
    make_landed_source,
)
from tests.support.tables import read_rows

PEOPLE = TableSpec.declare(
    "people", {"card": "bigint", "name": "string", "born": "date", "batch": "int"}
)
INDEXES = {"by_card": ["card"], "by_name_born": ["name", "born"]}
BASE_DATE = date(1990, 1, 1)


def people(batch):
    """Return rows with batch-specific cards and name, including a duplicate, plus a shared card and a null-key row."""
    rows = [
        (10 * batch + number, f"name {batch}", BASE_DATE.replace(day=number))
        for number in (1, 2, 2)
    ]
    return [(*row, batch) for row in (*rows, (0, "filler", None), (None, None, None))]


def make_batch_df(spark, batch):
    return create_local_df(spark, people(batch), PEOPLE.ddl).coalesce(1)


def corrupt_unmatched_files(df, condition):
    """Overwrite the data files with no row matching the condition, so that reading any of them fails."""
    matched_files = {
        urlparse(row[0]).path
        for row in df.filter(condition).select("_metadata.file_path").collect()
    }
    unmatched_files = {urlparse(file).path for file in df.inputFiles()} - matched_files
    assert unmatched_files
    for file in unmatched_files:
        Path(file).write_text("deliberately not Parquet")


@pytest.fixture
def table(spark, warehouse):
    """Indexed table with batch 1 written before index creation and batch 2 written after."""
    table = IndexedTable(warehouse, PEOPLE)
    table.append(make_batch_df(spark, 1))
    table.create_indexes(INDEXES)
    table.append(make_batch_df(spark, 2))
    return table


def test_lookup_by_indexes(spark, data_dir):
    lookups = rules.get_lookup_rules(data_dir)
    requests = []
    for row in read_rows(data_dir, "person_records"):
        identifiers = {
            "phone_number": lookups.phone(row.phone)[0],
            "idcard": lookups.identity(row.id_no)[1],
        }
        fullname = rules.scrub(row.fullname)
        birth_date = rules.scrub(row.birth_date)
        person = {"fullname": rules.title(fullname), "dob": rules.day_first(birth_date)}
        requests.append(
            person
            | {name: value and token(value) for name, value in identifiers.items()}
        )
    expected = []
    for index_name, columns in SUBSCRIBER_INDEXES.items():
        keys = {
            key
            for request in requests
            if None not in (key := tuple(map(request.get, columns)))
        }
        rows = read_rows(data_dir, "subscriber_history")
        expected += [
            (index_name, *row)
            for row in rows
            if tuple(getattr(row, column) for column in columns) in keys
        ]
    assert_rows(storage.lookup_by_indexes(spark, data_dir), expected)


def test_lookup_reads_only_files_with_matching_keys(spark, table, warehouse):
    table.append(make_batch_df(spark, 3))
    assert_rows(
        table.find("by_card", 0), [(0, "filler", None, batch) for batch in (1, 2, 3)]
    )
    corrupt_unmatched_files(warehouse.read("people"), "batch = 2")
    assert_rows(table.find("by_card", 22), people(2)[1:3])
    assert_rows(table.find("by_name_born", "name 2", "1990-01-01"), people(2)[:1])
    keys_df = create_local_df(
        spark, [(22, "x"), (22, "y"), (99, "z"), (None, None)], "card int, name string"
    )
    assert_rows(table.lookup("by_card", keys_df), people(2)[1:3])
    for index_name, *values in [
        ("by_card", 99),
        ("by_card", None),
        ("by_name_born", "filler", None),
    ]:
        assert table.find(index_name, *values).isEmpty()


def test_writes_bypassing_indexes_are_visible_before_and_after_refresh(
    spark, table, warehouse
):
    warehouse.replace(PEOPLE, warehouse.read("people").filter("batch = 2"))
    warehouse.append(PEOPLE, make_batch_df(spark, 3))
    for _ in range(2):
        assert_rows(table.find("by_card", 0).select("batch"), [(2,), (3,)])
        table.refresh()
    corrupt_unmatched_files(warehouse.read("people"), "false")
    table.append(make_batch_df(spark, 4))
    assert_rows(table.find("by_card", 41), people(4)[:1])


def test_failed_index_update_during_append_loses_no_rows(spark, table, warehouse):
    class FailingWarehouse(Warehouse):
        def append(self, spec, df):
            if "by_card" in spec.name:
                raise ConnectionError
            super().append(spec, df)

    failing_table = IndexedTable(
        FailingWarehouse(spark, f"{warehouse.database}_dying", warehouse.location),
        PEOPLE,
    )
    with pytest.raises(ConnectionError):
        failing_table.append(make_batch_df(spark, 3))
    assert_rows(failing_table.find("by_card", 31), people(3)[:1])
    table.refresh()
    assert_rows(table.find("by_name_born", "name 3", BASE_DATE), people(3)[:1])


def test_index_compaction_drops_stale_entries_after_max_extensions(
    spark, table, warehouse, monkeypatch
):
    monkeypatch.setattr("feedworks.sinks.indexes.MAX_EXTENSIONS", 1)
    table.drop_index("by_name_born")
    warehouse.replace(PEOPLE, make_batch_df(spark, 3))
    table.append(make_batch_df(spark, 4))
    (index_table_name,) = set(warehouse.table_names()) - {"people"}
    assert warehouse.read(index_table_name).count() == 2 * 3
    assert_rows(table.find("by_card", 0).select("batch"), [(3,), (4,)])


def test_lookup_handles_special_characters_and_nulls_in_partition_values(
    spark, warehouse
):
    table = IndexedTable(warehouse, replace(PEOPLE, partition_by="name"))
    names = ["a, b", "100% Đ+/=", None]
    table.create_indexes({"by_card": ["card"]})
    table.append(
        create_local_df(
            spark,
            [(card, name, None, 1) for card, name in enumerate(names)],
            PEOPLE.ddl,
        )
    )
    assert [table.find("by_card", card).first().name for card in range(3)] == names


def test_index_can_be_redefined_and_unknown_column_or_index_raises(table):
    table.create_indexes({"by_card": ["card", "batch"]})
    assert table.indexes() == INDEXES | {"by_card": ["card", "batch"]}
    assert_rows(table.find("by_card", 0, 2), [(0, "filler", None, 2)])
    with pytest.raises(ValueError, match="needs one or more columns"):
        table.create_indexes({"by_colour": ["colour"]})
    with pytest.raises(ValueError, match="has no index"):
        table.find("by_colour", "red")


def test_load_updates_target_table_indexes(spark, loader, warehouse, tmp_path):
    contacts = IndexedTable(warehouse, get_storage_spec(CONTACTS.target))
    contacts.create_indexes({"by_name": ["fullname"]})
    write_delivery(tmp_path, "t1.csv")
    write_delivery(tmp_path, "t4.csv", make_file_content(["0916|giang"]))
    loader.load_files(make_landed_source(spark, tmp_path))
    corrupt_unmatched_files(warehouse.read("contacts"), "fullname = 'Giang'")
    assert_rows(
        contacts.find("by_name", "Giang").select("phone_number", "quarter"),
        [(token("0916"), "2022Q2")],
    )
