"""Test leases, table locks, and concurrent or failed loads across runs that share only storage. All data is synthetic."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from threading import Barrier

import pytest

from feedworks.claims import LeaseExpiredError, LeaseManager
from feedworks.frames import create_local_df
from feedworks.loads.loader import Loader
from feedworks.logbook import CommitLog, count_entries, get_entry_path
from feedworks.schemas import TableSpec
from feedworks.session import run_concurrently
from feedworks.sinks.warehouse import Warehouse
from tests.support.contacts import (
    CONTACTS,
    assert_loaded,
    column,
    write_delivery,
    make_landed_source,
)

SHORT_LEASE_SECONDS = 2
NOTES = TableSpec.declare(
    "notes", {"note": "string", "shelf": "string"}, partition_by="shelf"
)


def at_once(func, runs):
    start_barrier = Barrier(runs)

    def run(run_index):
        start_barrier.wait()
        return func(run_index)

    with ThreadPoolExecutor(runs) as pool:
        return list(pool.map(run, range(runs)))


def open_in_separate_catalog(warehouse, name):
    """Open the same warehouse location under a separate catalog database to simulate another process."""
    return Warehouse(
        warehouse.spark, f"{warehouse.database}_{name}", warehouse.location
    )


def make_interrupted_feed(callback):
    """Return a contacts feed that invokes ``callback`` after a run starts a delivery but before it writes the rows."""

    def clean(df, lookups):
        callback()
        return CONTACTS.clean(df, lookups)

    return replace(CONTACTS, clean=clean)


def test_exactly_one_concurrent_writer_commits_each_entry(spark, tmp_path):
    for entry_index in range(5):
        committed = at_once(
            lambda writer_id: CommitLog(spark, str(tmp_path)).offer(
                entry_index, {"by": writer_id}
            ),
            runs=8,
        )
        count, latest_entry = CommitLog(spark, str(tmp_path)).latest()
        assert (sum(committed), count, latest_entry["by"]) == (
            1,
            entry_index + 1,
            committed.index(True),
        )


@pytest.mark.parametrize("count", [*range(9), 1_000_000])
def test_count_entries_uses_logarithmic_number_of_probes(count):
    probed_paths = []

    def exists(path):
        probed_paths.append(path)
        return path < get_entry_path("book", count)

    assert (
        count_entries("book", exists)
        == count_entries("book", exists, count // 2)
        == count
    )
    assert len(probed_paths) <= 4 * (count + 1).bit_length()


def test_each_contended_name_is_leased_to_exactly_one_run(spark, tmp_path):
    leases = at_once(
        lambda run_index: LeaseManager(spark, str(tmp_path)).take(
            map(str, range(run_index, run_index + 4))
        ),
        runs=6,
    )
    assert sorted(name for lease in leases for name in lease.names) == list(
        map(str, range(9))
    )


def test_lease_is_renewed_by_heartbeat_and_expires_without_it(spark, tmp_path):
    lease_manager = LeaseManager(spark, str(tmp_path), SHORT_LEASE_SECONDS)
    stale_lease = lease_manager.take(["silent"])
    with lease_manager.take(["living", "silent"]) as active_lease:
        assert active_lease.names == {"living"}
        time.sleep(SHORT_LEASE_SECONDS + 0.1)
        active_lease.confirm()
        with pytest.raises(LeaseExpiredError):
            stale_lease.confirm()
        assert lease_manager.take(["living", "silent"]).names == {"silent"}
    assert lease_manager.take(["living"]).names == {"living"}


def test_table_lock_makes_writes_from_another_catalog_visible(spark, warehouse):
    other_warehouse = open_in_separate_catalog(warehouse, "other")
    steps = [
        (warehouse.append, "a1"),
        (other_warehouse.replace, "b1"),
        (warehouse.append, "c1"),
        (other_warehouse.append, "d2"),
    ]
    for write, row in steps:
        with write.__self__.turn(NOTES):
            write(NOTES, create_local_df(spark, [row], NOTES.ddl))
    with warehouse.turn(NOTES):
        assert (
            column(warehouse, "notes", "note")
            == column(other_warehouse, "notes", "note")
            == ["b", "c", "d"]
        )


def test_append_does_not_commit_task_output_from_failed_writer(spark, warehouse):
    warehouse.create(NOTES)
    orphaned_task_dir = f"{warehouse.location}/notes/_temporary/0/task_202201010000000000_0001_m_000000/shelf=1"
    create_local_df(spark, ["x"], "note string").write.parquet(orphaned_task_dir)
    warehouse.append(NOTES, create_local_df(spark, ["a1"], NOTES.ddl))
    assert column(warehouse, "notes", "note") == ["a"]


def test_concurrent_runs_load_each_file_exactly_once(
    spark, warehouse, lookups, cipher, tmp_path
):
    for name in ("t1.csv", "t4.csv", "t7.csv.gz", "t10.csv"):
        write_delivery(tmp_path, name)
    source = make_landed_source(spark, tmp_path)

    def run(name, paths_per_batch):
        run_warehouse = open_in_separate_catalog(warehouse, name)
        Loader(
            run_warehouse, [CONTACTS], lookups, cipher, paths_per_batch=paths_per_batch
        ).load_files(source)

    run_concurrently(spark, run, {"first": 1, "second": 1, "third": 3})
    assert_loaded(Loader(warehouse, [CONTACTS], lookups, cipher).warehouse, files=4)


def test_overlapping_run_skips_in_progress_files(
    spark, loader, warehouse, lookups, cipher, tmp_path
):
    for name in ("t1.csv", "t2.csv"):
        write_delivery(tmp_path, name)

    def run_second_load():
        loader.load_files(make_landed_source(spark, tmp_path))
        assert column(warehouse, "load_ledger", "file_name") == ["t2.csv"]

    first_loader = Loader(
        open_in_separate_catalog(warehouse, "first"),
        [make_interrupted_feed(run_second_load)],
        lookups,
        cipher,
        paths_per_batch=1,
    )
    first_loader.load_files(make_landed_source(spark, tmp_path))
    assert_loaded(first_loader.warehouse, files=2)


def test_overlapping_runs_load_source_table_exactly_once(spark, loader, warehouse):
    source_df = create_local_df(
        spark,
        [(1, "0911", "an"), (2, None, "nobody")],
        "id long, phone string, name string",
    )
    load_args = CONTACTS.name, "2022/shop/t1", source_df, "id"
    loader.with_feeds(
        [make_interrupted_feed(lambda: loader.load_table(*load_args))]
    ).load_table(*load_args)
    assert [
        column(warehouse, name, "row_no") for name in ("contacts", "quarantine")
    ] == [[1], [2]]
    assert column(warehouse, "load_ledger", "rows_loaded") == [1]


def test_run_with_expired_lease_is_taken_over_and_writes_no_rows(
    spark, loader, lookups, cipher, tmp_path, monkeypatch
):
    class ShortLeaseWarehouse(Warehouse):
        def claims(self, kind):
            return LeaseManager(
                spark,
                f"{self.location}/_claims/{kind}",
                SHORT_LEASE_SECONDS if kind == "deliveries" else 600,
            )

    monkeypatch.setattr("feedworks.claims.Claim._keep_alive", lambda _lease: None)
    write_delivery(tmp_path, "t1.csv")
    warehouse = ShortLeaseWarehouse(
        spark, loader.warehouse.database, loader.warehouse.location
    )
    takeover_feed = make_interrupted_feed(
        lambda: loader.load_files(make_landed_source(spark, tmp_path), wait=True)
    )
    with pytest.raises(LeaseExpiredError):
        Loader(warehouse, [takeover_feed], lookups, cipher).load_files(
            make_landed_source(spark, tmp_path)
        )
    assert_loaded(warehouse, files=1)
