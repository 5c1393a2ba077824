"""Test streaming jobs with restarts, late data and replayed micro-batches. All test data is synthetic."""

import gzip
import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from feedworks.frames import create_local_df
from feedworks.loads.loader import Loader
from feedworks.operators.drift import compute_population_stability
from feedworks.schemas import SUBSCRIBERS
from feedworks.session import run_concurrently
from feedworks.sources.arrivals import ArrivalLog
from feedworks.sources.tables import TABLE_SCHEMAS
from feedworks.streaming import registrations
from feedworks.streaming.ingest import ingest_pending_files, follow
from feedworks.streaming.monitors import monitor_drift, monitor_error_rates
from feedworks.streaming.registrations import (
    add_to_directory,
    track_unknown_numbers,
    track_registrations,
)
from feedworks.streaming.running import process_available_data, start
from tests.support.compare import assert_rows
from tests.support.contacts import (
    CONTACTS,
    EXPECTED_NAMES,
    column,
    write_delivery,
    write_hidden_deliveries,
    make_file_content,
)


@pytest.fixture
def stream(spark, tmp_path):
    """Return a function that runs a job over batches of rows, restarting it from the same checkpoint for each batch."""

    def run(build_job, schema, *batches):
        for batch in batches:
            create_local_df(spark, batch, schema).coalesce(1).write.mode(
                "append"
            ).parquet(f"{tmp_path}/inbox")
            job = build_job(
                spark.readStream.schema(schema).parquet(f"{tmp_path}/inbox")
            )
            process_available_data(
                spark, job, f"{tmp_path}/checkpoint", state_partitions=2
            )
        assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 2

    return run


def test_file_ingestion_is_idempotent_when_batches_are_replayed(
    spark, warehouse, lookups, cipher, tmp_path
):
    loader = Loader(warehouse, [CONTACTS], lookups, cipher)
    landing = tmp_path / "landing"
    for name, log_dir in (
        ("t6.csv", "first"),
        ("t1.csv.gz", "first"),
        ("t7.csv", "second"),
    ):
        write_delivery(landing, name)
        ingest_pending_files(
            ArrivalLog(spark, f"{tmp_path}/{log_dir}", {CONTACTS.name: str(landing)}),
            loader,
        )
    assert column(warehouse, "contacts", "month") == sorted(
        ["202201", "202206", "202207"] * len(EXPECTED_NAMES)
    )


@pytest.fixture
def arrival_log(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    return ArrivalLog(
        spark, f"{tmp_path}/log [1] 100%", {CONTACTS.name: f"{tmp_path}/landing"}
    )


def read_pending_micro_batches(log):
    """Consume the arrival log's pending micro-batches and return the file names in each."""
    batches = []

    def record_batch(files_df, _batch_id):
        batches.append(
            sorted(file.path.rpartition("/")[2] for file in files_df.collect())
        )

    process_available_data(
        log.spark,
        log.stream().writeStream.foreachBatch(record_batch),
        f"{log.folder}/progress",
    )
    return batches


def test_hidden_and_empty_files_are_ingested(
    warehouse, lookups, cipher, arrival_log, tmp_path
):
    loader = Loader(warehouse, [CONTACTS], lookups, cipher)
    ingest_pending_files(arrival_log, loader)
    expected = write_hidden_deliveries(tmp_path / "landing")
    ingest_pending_files(arrival_log, loader)
    assert_rows(
        warehouse.read("load_ledger").select("file_name", "status", "rows_loaded"),
        expected,
    )


def test_micro_batch_contains_only_new_and_modified_files(
    arrival_log, tmp_path, monkeypatch
):
    monkeypatch.setattr("feedworks.sources.arrivals.MAX_KNOWN_TABLES", 2)
    for name in ("t1.csv", "t2.csv"):
        write_delivery(tmp_path / "landing", name)
    assert arrival_log.discover() == 2
    assert read_pending_micro_batches(arrival_log) == [["t1.csv", "t2.csv"]]

    os.utime(write_delivery(tmp_path / "landing", "t3.csv"), (1, 1))
    assert [arrival_log.discover(), arrival_log.discover()] == [1, 0]
    assert read_pending_micro_batches(arrival_log) == [["t3.csv"]]

    write_delivery(tmp_path / "landing", "t1.csv", b"sent again")
    assert sorted(
        run_concurrently(
            arrival_log.spark, lambda *_: arrival_log.discover(), {1: 1, 2: 2}
        ).values()
    ) == [0, 1]
    assert arrival_log.discover() == 0
    write_delivery(tmp_path / "landing", "undiscovered.csv")
    assert read_pending_micro_batches(arrival_log) == [["t1.csv"]]


def test_restarted_stream_loads_failed_and_subsequent_batches(
    warehouse, lookups, cipher, arrival_log, tmp_path
):
    class FailingLoader(Loader):
        def load_files(self, deliveries, wait=False):
            raise ConnectionError

    write_delivery(tmp_path / "landing", "t1.csv")
    with pytest.raises(StreamingQueryException):
        ingest_pending_files(
            arrival_log, FailingLoader(warehouse, [CONTACTS], lookups, cipher)
        )
    write_delivery(tmp_path / "landing", "t2.csv.gz").write_bytes(
        b"deliberately not gzip"
    )
    arrival_log.discover()
    write_delivery(tmp_path / "landing", "t2.csv.gz")
    ingest_pending_files(arrival_log, Loader(warehouse, [CONTACTS], lookups, cipher))
    assert column(warehouse, "contacts", "month") == sorted(
        ["202201", "202202"] * len(EXPECTED_NAMES)
    )


def test_file_reverted_to_earlier_version_is_reingested(
    warehouse, lookups, cipher, arrival_log, tmp_path
):
    def deliver(name, mtime):
        os.utime(
            write_delivery(
                tmp_path / "landing", "t1.csv", make_file_content([f"0916|{name}"])
            ),
            (mtime, mtime),
        )
        return arrival_log.discover()

    loader = Loader(warehouse, [CONTACTS], lookups, cipher, replace_resent=True)
    assert [
        deliver("giang", 1),
        deliver("hoa", 2),
        deliver("giang", 1),
        deliver("giang", 1),
    ] == [1, 1, 1, 0]
    ingest_pending_files(arrival_log, loader)
    assert column(warehouse, "contacts", "fullname") == ["Giang"]
    assert deliver("hoa", 2) == 1
    ingest_pending_files(arrival_log, loader)
    assert column(warehouse, "contacts", "fullname") == ["Hoa"]


def test_unreadable_file_is_retried_but_withdrawn_file_is_not(
    loader, arrival_log, tmp_path
):
    withdrawn_file = write_delivery(tmp_path / "landing", "t1.csv")
    valid_gzip = gzip.compress(make_file_content(["0916|giang"]))
    # Simulate a transient storage failure by changing the contents while keeping the same size and mtime.
    unreadable_file = write_delivery(tmp_path / "landing", "t2.csv.gz")
    for content, months in (
        (bytes(len(valid_gzip)), {"202201"}),
        (valid_gzip, {"202202"}),
    ):
        unreadable_file.write_bytes(content)
        os.utime(unreadable_file, (1, 1))
        ingest_pending_files(arrival_log, loader)
        assert set(column(loader.warehouse, "contacts", "month")) == months
        loader.withdraw([f"file:{withdrawn_file}"])


def test_follow_ingests_files_until_stream_is_stopped(
    warehouse, lookups, cipher, arrival_log, tmp_path
):
    loader = Loader(warehouse, [CONTACTS], lookups, cipher)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(follow, arrival_log, loader, pause_seconds=1)
        upload = write_delivery(tmp_path / "landing", "t1.csv._COPYING_")
        upload.rename(upload.with_name("t1.csv"))
        deadline = time.time() + 120
        while not (
            future.done()
            or time.time() > deadline
            or column(warehouse, "load_ledger", "file_name")
        ):
            time.sleep(0.5)
        for query in warehouse.spark.streams.active:
            query.processAllAvailable()
            query.stop()
    future.result()
    assert column(warehouse, "contacts", "fullname") == EXPECTED_NAMES


def test_late_registration_is_counted_without_overwriting_latest_record(
    stream, warehouse
):
    def make_row(number, month, name):
        return [
            {"phone_number": number, "import_month": month, "fullname": name}.get(c)
            for c in SUBSCRIBERS.columns
        ]

    first_batch = [make_row("a", "202105", "New"), make_row("b", "202101", "Old")]
    second_batch = [
        make_row("a", "202001", "Old"),
        make_row("b", "202102", None),
        make_row("c", "202113", "Undated"),
    ]
    stream(
        lambda df: track_registrations(df, warehouse, buckets=2),
        SUBSCRIBERS.ddl,
        first_batch,
        second_batch,
    )
    current_df = warehouse.read("current_subscribers").select(
        "phone_number", "import_month", "fullname", "rows_seen"
    )
    assert_rows(current_df, [("a", "202105", "New", 2), ("b", "202102", None, 2)])


def test_late_log_line_is_counted_in_its_event_time_window(stream, warehouse):
    first_batch = [
        ("a", 0, "2022-01-01 10:00:00|r|m|INFO|>x"),
        ("a", 1, "2023-01-01 10:00:00|r|m|CRITICAL|>x"),
    ]
    second_batch = [("b", 0, "2022-01-01 10:59:59|r|m|ERROR|>x"), ("b", 1, "continued")]
    stream(
        lambda df: monitor_error_rates(df, warehouse),
        TABLE_SCHEMAS["run_log"],
        first_batch,
        second_batch,
    )
    expected = [
        (datetime(2022, 1, 1, 10), 2, 1, 0, 0.5),
        (datetime(2023, 1, 1, 10), 1, 0, 1, 0.0),
    ]
    assert_rows(warehouse.read("error_rates"), expected)


def test_streaming_psi_matches_batch_psi(spark, stream, warehouse):
    schema = "issue_month string, ll_data long"
    bills = [("202101", size) for size in range(30)] + [
        ("202102", size * size) for size in range(9)
    ]
    baseline_df = create_local_df(spark, bills[:30], schema)
    current_df = create_local_df(spark, bills[30:], schema)
    stream(
        lambda df: monitor_drift(df, baseline_df, "ll_data", warehouse),
        schema,
        bills[::2],
        bills[1::2],
    )
    psi = (
        compute_population_stability(
            baseline_df, current_df, ["ll_data"], ["quantiles"]
        )
        .first()
        .psi
    )
    assert_rows(
        warehouse.read("monthly_stability"), [("202101", 30, 0.0), ("202102", 9, psi)]
    )


def test_unknown_numbers_are_deduplicated_across_formats(
    spark, stream, lookups, tmp_path
):
    unknown, known = (f"{lookups.prefixes.mobile[0]:{digit}<9}" for digit in "12")
    directory_df = create_local_df(spark, [(f"0{known}",)], "msisdn string")
    output_dir = f"{tmp_path}/unknown"
    batches = [(f"0{unknown}",), (known,), ("12",), (None,)], [(f"+84 {unknown}",)]
    stream(
        lambda df: track_unknown_numbers(
            df, directory_df, lookups.prefixes, output_dir
        ),
        "phone string",
        *batches,
    )
    assert_rows(spark.read.parquet(output_dir), [(f"84{unknown}", "so_di_dong")])


def test_only_first_micro_batch_reads_phone_directory(spark, lookups, tmp_path):
    numbers = [f"84{lookups.prefixes.mobile[0]:{digit}<9}" for digit in "12345"]
    directory_df, output_dir = (
        create_local_df(spark, zip(numbers[:3]), "msisdn string"),
        f"{tmp_path}/unknown",
    )

    def run_and_count_input_rows(*phones):
        create_local_df(spark, zip(phones), "phone string").write.parquet(
            f"{tmp_path}/inbox", mode="append"
        )
        records_df = spark.readStream.schema("phone string").parquet(
            f"{tmp_path}/inbox"
        )
        job = track_unknown_numbers(
            records_df, directory_df, lookups.prefixes, output_dir
        )
        query = start(
            spark,
            job.trigger(availableNow=True),
            f"{tmp_path}/checkpoint",
            state_partitions=2,
        )
        query.awaitTermination()
        assert "Join" not in query._jsq.explainInternal(False)
        return [source.numInputRows for source in query.lastProgress.sources]

    assert run_and_count_input_rows(numbers[0]) == [1, 3]
    directory_df = directory_df.selectExpr(
        "string(raise_error('the directory was read again')) as msisdn"
    )
    assert run_and_count_input_rows(numbers[1], numbers[3]) == [2, 0]
    add_to_directory(
        create_local_df(spark, zip(numbers[3:]), "msisdn string"),
        lookups.prefixes,
        output_dir,
    )
    assert run_and_count_input_rows(*numbers) == [5, 2]
    assert_rows(spark.read.parquet(output_dir).select("msisdn"), [(numbers[3],)])


def test_replayed_micro_batch_writes_no_duplicate_numbers(
    spark, stream, lookups, tmp_path, monkeypatch
):
    first, second = (f"84{lookups.prefixes.mobile[0]:{digit}<9}" for digit in "12")
    directory_df = create_local_df(spark, [], "msisdn string")
    original_append = registrations._append_once

    def build_job(df):
        return track_unknown_numbers(
            df, directory_df, lookups.prefixes, f"{tmp_path}/unknown"
        )

    def append_then_fail(*args):
        original_append(*args)
        raise ConnectionError

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(registrations, "_append_once", append_then_fail)
        stream(build_job, "phone string", [(first,)])
    stream(build_job, "phone string", [(first,), (second,)])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/unknown").select("msisdn"),
        [(first,), (second,)],
    )
