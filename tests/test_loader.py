"""Test that file loads are complete, idempotent, and recoverable after a failure at any step."""

from dataclasses import replace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from feedworks.frames import create_local_df
from feedworks.loads.loader import Loader
from feedworks.sinks.warehouse import Warehouse
from feedworks.workspace import checkpoint
from tests.support.aes import token
from tests.support.compare import assert_rows, collect_rows
from tests.support.contacts import (
    CONTACTS,
    EXPECTED_REJECTS,
    EXPECTED_NAMES,
    assert_loaded,
    column,
    write_delivery,
    write_hidden_deliveries,
    make_file_content,
    make_landed_source,
)


def test_loads_each_format_once_and_leaves_unreadable_files_pending(
    spark, loader, warehouse, tmp_path
):
    for name in ("t1 [a] 100%+.csv", "t4.csv.gz", "t7.csv.bz2", "t10.zip", "t11.rar"):
        write_delivery(tmp_path, name)
    truncated_file = write_delivery(tmp_path, "t12.csv.gz")
    truncated_file.write_bytes(truncated_file.read_bytes()[:-12])
    for _ in range(2):
        loader.load_files(make_landed_source(spark, tmp_path))
        assert_loaded(warehouse, files=5)
    assert [
        path.rpartition("/")[2] for path in column(warehouse, "pending_files", "path")
    ] == ["t11.rar", "t12.csv.gz"]
    first_quarter_df = (
        warehouse.read("contacts")
        .filter("quarter = '2022Q1'")
        .select("row_no", "phone_number", "month")
    )
    assert_rows(
        first_quarter_df, [(0, token("0911"), "202201"), (1, token("0912"), "202201")]
    )


def test_rejects_and_records_files_with_invalid_header_or_month(
    spark, loader, warehouse, tmp_path
):
    write_delivery(
        tmp_path, "t1.csv", make_file_content(["0911|x"], header="phone|colour")
    )
    write_delivery(tmp_path, "t13.csv", make_file_content(["0911|an"]))
    write_delivery(tmp_path, "t2.csv", make_file_content([]))
    write_delivery(tmp_path, "t3.csv", b"\xef\xbb\xbfNAME|note|Phone\r\nan|x|0911\r\n")
    loader.load_files(make_landed_source(spark, tmp_path))
    statuses = [
        ("t1.csv", "refused"),
        ("t13.csv", "refused"),
        ("t2.csv", "loaded"),
        ("t3.csv", "loaded"),
    ]
    assert_rows(warehouse.read("load_ledger").select("file_name", "status"), statuses)
    assert column(warehouse, "quarantine", "reason") == ["bad_header", "bad_month"]
    assert_rows(
        warehouse.read("contacts").select("phone_number", "fullname"),
        [(token("0911"), "An")],
    )


@pytest.mark.parametrize("unwritten", ["contacts", "quarantine", "load_ledger"])
def test_file_load_recovers_after_write_failure(
    spark, warehouse, lookups, cipher, tmp_path, unwritten
):
    class FailingWarehouse(Warehouse):
        writes = 0

        def append(self, spec, df):
            if spec.name == unwritten:
                self.writes += 1
                if self.writes == 2:
                    raise ConnectionError
            super().append(spec, df)

    for name in ("t1.zip", "t2.csv", "t3.csv"):
        write_delivery(tmp_path, name)
    failing_warehouse = FailingWarehouse(spark, warehouse.database, warehouse.location)
    with pytest.raises(ConnectionError):
        Loader(
            failing_warehouse, [CONTACTS], lookups, cipher, paths_per_batch=1
        ).load_files(make_landed_source(spark, tmp_path))

    reopened_warehouse = Warehouse(
        spark, f"{warehouse.database}_again", warehouse.location
    )
    Loader(reopened_warehouse, [CONTACTS], lookups, cipher).load_files(
        make_landed_source(spark, tmp_path)
    )
    assert_loaded(reopened_warehouse, files=4)


def test_task_retries_do_not_affect_results(spark, loader, warehouse, tmp_path):
    @F.udf("string")
    def fail_on_first_attempt(text):
        if TaskContext.get().attemptNumber() == 0 and text == "Binh":
            raise ConnectionError
        return text

    def clean(df, lookups):
        return CONTACTS.clean(df, lookups).withColumn(
            "fullname", fail_on_first_attempt("fullname")
        )

    write_delivery(tmp_path, "t1.csv")
    write_delivery(tmp_path, "t2.zip")
    loader.with_feeds([replace(CONTACTS, clean=clean)]).load_files(
        make_landed_source(spark, tmp_path)
    )
    assert_loaded(warehouse, files=3)


def test_quarantine_replay_matches_direct_load_with_relaxed_limits(
    spark, loader, lookups, cipher, tmp_path
):
    source_file = write_delivery(tmp_path, "t1.csv")
    direct_loader = Loader(
        Warehouse.scratch(spark, "direct"), [CONTACTS.widened(2)], lookups, cipher
    )
    direct_loader.load_files(make_landed_source(spark, tmp_path))
    loader.load_files(make_landed_source(spark, tmp_path))
    source_file.write_text("the replay must not need this file")

    for _ in range(2):
        loader.with_feeds([CONTACTS.widened(2)]).replay_quarantine()
        for table in ("contacts", "quarantine"):
            expected = collect_rows(direct_loader.warehouse.read(table).drop("payload"))
            assert_rows(loader.warehouse.read(table).drop("payload"), expected)
    assert column(loader.warehouse, "contacts", "fullname") == [
        *EXPECTED_NAMES,
        "Chi Lan Anh",
    ]
    assert loader.warehouse.fields("contacts") == direct_loader.warehouse.fields(
        "contacts"
    )


def test_range_replay_inserts_only_missing_rows(spark, loader, warehouse, tmp_path):
    write_delivery(tmp_path, "t1.csv")
    write_delivery(tmp_path, "t2.csv")
    loader.load_files(make_landed_source(spark, tmp_path))
    row_ranges = [("t1.csv", 1, 2), ("t1.csv", 2, 3), ("gone.csv", 0, 9)]
    ranges_df = spark.createDataFrame(
        row_ranges, "file_name string, row_from long, row_to long"
    )
    for _ in range(2):
        loader.with_feeds([CONTACTS.widened(2)]).replay_ranges(
            make_landed_source(spark, tmp_path), ranges_df
        )
        assert column(warehouse, "contacts", "fullname") == sorted(
            [*EXPECTED_NAMES * 2, "Chi Lan Anh"]
        )
        assert_rows(
            warehouse.read("quarantine").select("row_no", "reason"),
            EXPECTED_REJECTS + EXPECTED_REJECTS[1:],
        )


def test_identifiers_are_not_stored_in_plaintext(spark, loader, warehouse, tmp_path):
    phone = "0987654321"
    write_delivery(
        tmp_path,
        "t1.csv",
        make_file_content(
            [f"{phone}|an", f"{phone}|far too long a name", f"{phone}|a|b"]
        ),
    )
    loader.load_files(make_landed_source(spark, tmp_path))
    assert warehouse.read("quarantine").count() == 2
    for table in warehouse.table_names():
        assert phone not in repr(warehouse.read(table).collect())


def test_records_hidden_and_empty_files_in_ledger(spark, loader, warehouse, tmp_path):
    expected = write_hidden_deliveries(tmp_path)
    loader.load_files(make_landed_source(spark, tmp_path))
    assert_rows(
        warehouse.read("load_ledger").select("file_name", "status", "rows_loaded"),
        expected,
    )


def test_quarantines_undecodable_lines_until_encoding_is_configured(
    spark, loader, warehouse, tmp_path
):
    for name in ("t1.csv", "t2.csv.gz"):
        write_delivery(
            tmp_path,
            name,
            make_file_content(["0911|an"])
            + "0912|lê vân\n".encode("cp1258")
            + b"0913|\x81\n",
        )
    loader.load_files(make_landed_source(spark, tmp_path))
    assert column(warehouse, "contacts", "fullname") == ["An"] * 2
    assert column(warehouse, "quarantine", "reason") == ["bad_encoding"] * 4
    loader.with_feeds([replace(CONTACTS, encoding="cp1258")]).replay_quarantine()
    assert column(warehouse, "contacts", "fullname") == ["An"] * 2 + ["Lê Vân"] * 2
    assert_rows(
        warehouse.read("quarantine").select("row_no", "reason"),
        [(2, "bad_encoding")] * 2,
    )


def test_uses_embedded_row_numbers_only_for_numbered_sources(
    spark, loader, warehouse, tmp_path
):
    content = make_file_content(
        ["70\t0911|an", "", "x\t0912|binh"], header="row_no\tphone|name"
    )
    write_delivery(tmp_path / "agreed", "t1.csv", content)
    loader.load_files(
        replace(make_landed_source(spark, tmp_path / "agreed"), numbered=True)
    )
    loader.replay_quarantine()
    assert_rows(warehouse.read("contacts").select("row_no", "fullname"), [(70, "An")])
    assert column(warehouse, "quarantine", "reason") == ["bad_row_no"]

    write_delivery(
        tmp_path / "plain",
        "t2.csv",
        make_file_content(
            ["row_no\t0913\tchi", "", "9\t0914\tem"], "row_no\tphone\tname"
        ),
    )
    loader.with_feeds([replace(CONTACTS, separator="\t")]).load_files(
        make_landed_source(spark, tmp_path / "plain")
    )
    assert_rows(
        warehouse.read("contacts").select("row_no", "fullname"),
        [(70, "An"), (0, "Chi"), (2, "Em")],
    )


def test_incremental_table_load_ingests_each_row_once(spark, loader, warehouse):
    rows = [
        (5, "0911", "an"),
        (7, None, "nobody"),
        (2, "0911", "an"),
        (-1, "0912", "far too long"),
    ]
    for size in (2, 4, 4):
        source_df = create_local_df(
            spark, rows[:size], "id long, phone string, name string"
        )
        loader.load_table(CONTACTS.name, "2022/shop/t1", source_df, "id")
    assert column(warehouse, "contacts", "row_no") == [2, 5]
    assert_rows(
        warehouse.read("quarantine").select("row_no", "reason"),
        [(7, "missing_phone"), (-1, "too_long")],
    )
    assert_rows(
        warehouse.read("load_ledger").select("rows_loaded", "rows_rejected"),
        [(1, 1), (1, 1)],
    )


def make_source_df(spark, ids):
    rows = [(row_id, None if row_id % 5 == 0 else "0911", "an") for row_id in ids]
    return create_local_df(spark, rows, "id long, phone string, name string")


def assert_loaded_exactly_once(warehouse, ids):
    assert sorted(
        column(warehouse, "contacts", "row_no")
        + column(warehouse, "quarantine", "row_no")
    ) == sorted(ids)
    assert sum(
        column(warehouse, "load_ledger", F.expr("rows_loaded + rows_rejected"))
    ) == len(ids)


def test_tracks_loaded_ids_in_bitmaps_and_reads_only_ids_when_none_are_new(
    spark, loader, warehouse, monkeypatch
):
    monkeypatch.setattr("feedworks.loads.row_bitmaps.RUNS_PER_MERGE", 2)
    ids = [*range(0, 640, 2), *range(1, 640, 2), -(2**63), 2**63 - 1, -1, -64, -65]
    for size in (320, 640, len(ids)):
        loader.load_table(
            CONTACTS.name, "2022/shop/t1", make_source_df(spark, ids[:size]), "id"
        )
    assert warehouse.read("loaded_rows").count() == 640 // 64 + 4

    failing_columns = dict.fromkeys(
        ["phone", "name"], F.raise_error("a whole row was read").cast("string")
    )
    loader.load_table(
        CONTACTS.name,
        "2022/shop/t1",
        checkpoint(make_source_df(spark, ids)).withColumns(failing_columns),
        "id",
    )
    assert_loaded_exactly_once(warehouse, ids)
    with pytest.raises(Exception, match="has a row without"):
        loader.load_table(
            CONTACTS.name,
            "2022/shop/t1",
            make_source_df(spark, ids).replace(7, None),
            "id",
        )


@pytest.mark.parametrize("unwritten", ["loaded_rows", "quarantine", "load_ledger"])
def test_table_load_recovers_from_write_failure_without_duplicates(
    spark, loader, warehouse, lookups, cipher, unwritten
):
    class FailingWarehouse(Warehouse):
        def append(self, spec, df):
            if spec.name == unwritten:
                raise ConnectionError
            super().append(spec, df)

    failing_loader = Loader(
        FailingWarehouse(spark, warehouse.database, warehouse.location),
        [CONTACTS],
        lookups,
        cipher,
    )
    loader.load_table(
        CONTACTS.name, "2022/shop/t1", make_source_df(spark, range(50, 60)), "id"
    )
    with pytest.raises(ConnectionError):
        failing_loader.load_table(
            CONTACTS.name, "2022/shop/t1", make_source_df(spark, range(40, 70)), "id"
        )
    loader.load_table(
        CONTACTS.name, "2022/shop/t1", make_source_df(spark, range(80)), "id"
    )
    assert_loaded_exactly_once(warehouse, range(80))


def test_loads_files_when_listing_is_too_large_to_collect(
    spark, loader, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("feedworks.loads.loader.rows_if_few", lambda df: None)
    write_delivery(tmp_path, "t1.zip")
    write_delivery(tmp_path, "t2.csv")
    loader.load_files(make_landed_source(spark, tmp_path))
    assert_loaded(warehouse, files=3)
