"""Test that compaction and version cleanup keep a long-lived warehouse fast and correct. All data is synthetic."""

import shutil
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

from feedworks.frames import create_local_df
from feedworks.loads.loader import Loader
from feedworks.loads.targets import get_storage_spec
from feedworks.schemas import TableSpec
from feedworks.sinks.compaction import compact_small_files, get_partition_sizes
from feedworks.sinks.indexes import IndexedTable
from feedworks.sinks.warehouse import Warehouse
from tests.support.compare import assert_rows
from tests.support.contacts import (
    CONTACTS,
    assert_loaded,
    write_delivery,
    make_landed_source,
)

NOTES = TableSpec.declare("notes", {"number": "int", "topic": "string"})


def open_in_separate_catalog(warehouse, name):
    """Open the same warehouse location under a separate catalog database to simulate another process."""
    return Warehouse(
        warehouse.spark, f"{warehouse.database}_{name}", warehouse.location
    )


def remove(directories):
    for directory in directories:
        shutil.rmtree(urlparse(directory).path)


def test_replaces_table_after_old_versions_are_deleted(spark, warehouse):
    for version in range(2):
        warehouse.replace(NOTES, create_local_df(spark, [(version, "a")], NOTES.ddl))
    shutil.rmtree(min(Path(urlparse(warehouse.location).path).glob("notes.versions/*")))
    warehouse.replace(NOTES, create_local_df(spark, [(2, "a")], NOTES.ddl))
    for reader in (warehouse, open_in_separate_catalog(warehouse, "reader")):
        reader.create(NOTES)
        assert_rows(reader.read("notes"), [(2, "a")])


def test_only_partitions_replaced_by_committed_versions_are_superseded(
    spark, warehouse
):
    spec = replace(NOTES, partition_by="topic")
    table_path = f"{warehouse.location}/notes"
    warehouse.append(
        spec, create_local_df(spark, [(0, topic) for topic in "abcd"], spec.ddl)
    )
    warehouse.replace(spec, create_local_df(spark, [(1, "a"), (1, "b")], spec.ddl))
    warehouse.replace(
        spec, create_local_df(spark, [(2, "a")], spec.ddl), partitions=["c"]
    )
    Path(urlparse(f"{table_path}.versions/000000002/topic=d").path).mkdir(parents=True)
    superseded_dirs = warehouse.superseded_folders(spec)
    assert superseded_dirs == [
        f"{table_path}.versions/000000000/topic=a",
        *(f"{table_path}/topic={topic}" for topic in "abc"),
    ]
    remove(superseded_dirs)
    for reader in (warehouse, open_in_separate_catalog(warehouse, "reader")):
        reader.create(spec)
        assert_rows(reader.read("notes"), [(2, "a"), (1, "b"), (0, "d")])


def test_compacts_only_fragmented_partitions_and_splits_skewed_keys(spark, warehouse):
    spec = NOTES.extended({"text": "string"}, partition_by="topic")
    text_expr = "sha2(string(id div 2), 512) as text"
    warehouse.append(
        spec,
        spark.range(0, 12_000, 1, 12).selectExpr(
            "7 as number", "'crowded' as topic", text_expr
        ),
    )
    warehouse.append(
        spec,
        spark.range(0, 2, 1, 2).selectExpr(
            "int(null) as number", "'tidy' as topic", text_expr
        ),
    )
    original_rows = list(map(tuple, warehouse.read("notes").collect()))
    target_file_bytes = (
        get_partition_sizes(warehouse, spec).filter("files = 12").first().bytes // 3 + 1
    )
    assert compact_small_files(warehouse, spec, ["number"], target_file_bytes) == {
        "crowded": 12
    }
    assert compact_small_files(warehouse, spec, ["number"], target_file_bytes) == {}
    assert_rows(
        get_partition_sizes(warehouse, spec).drop("bytes"),
        [("crowded", 3, 12_000), ("tidy", 2, 2)],
    )
    assert_rows(warehouse.read("notes"), original_rows)


def test_repeated_loads_are_compacted_without_data_loss(
    spark, warehouse, lookups, cipher, tmp_path, monkeypatch
):
    monkeypatch.setattr("feedworks.loads.journal.MAX_SMALL_WRITES", 2)
    loaders = [
        Loader(target, [CONTACTS], lookups, cipher)
        for target in (warehouse, open_in_separate_catalog(warehouse, "second"))
    ]
    contacts_table = IndexedTable(warehouse, get_storage_spec(CONTACTS.target))
    contacts_table.create_indexes({"by_name": ["fullname"]})
    files = []
    for day, loader in enumerate(loaders * 2):
        files.append(write_delivery(tmp_path / f"day {day}", "t1.csv"))
        loader.load_files(make_landed_source(spark, tmp_path))
    assert (
        len(loader.journal.ledger().inputFiles()) <= 2
        and len(loader.journal.begun().inputFiles()) <= 3
    )
    assert_rows(
        loader.journal.begun().select("path"), [(f"file:{file}",) for file in files]
    )

    loaders[0].compact()
    remove(loaders[0].superseded_folders())
    assert [
        len(warehouse.read(name).inputFiles()) for name in ("contacts", "quarantine")
    ] == [1, 1]
    assert_loaded(warehouse, 4)
    assert contacts_table.find("by_name", "An").count() == 4

    loaders[1].withdraw([f"file:{files[0]}"])
    assert_loaded(loaders[1].warehouse, 3)
    loaders[0].load_files(make_landed_source(spark, tmp_path))
    assert_loaded(warehouse, 4)
