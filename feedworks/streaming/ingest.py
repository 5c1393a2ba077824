"""Streaming ingestion of delivered files."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedworks.loads.loader import Loader
from feedworks.sources.arrivals import ArrivalLog, get_latest_arrivals
from feedworks.sources.deliveries import LandedFileSource
from feedworks.streaming.running import start

DISCOVERY_INTERVAL_SECONDS = 60
RETRY_INTERVAL_SECONDS = 3600


def build_ingest_stream(
    listing_df: DataFrame, loader: Loader, numbered: bool = False
) -> DataStreamWriter:
    """Build a stream writer that passes each micro-batch of a file listing to the batch loader.

    The stream carries only file names; the loader reads the contents in parallel. The loader is idempotent, so a
    micro-batch replayed after a failure creates no duplicates. It waits for deliveries claimed by another run, because
    the stream will not emit them again if that run fails. If a file appears more than once in a micro-batch, its
    latest entry is used.
    """

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        loader.load_files(
            LandedFileSource(get_latest_arrivals(batch_df), numbered), wait=True
        )

    return listing_df.writeStream.foreachBatch(load_batch)


def ingest_pending_files(
    log: ArrivalLog, loader: Loader, numbered: bool = False
) -> None:
    """Discover new files, load everything the stream has not yet processed, and stop.

    Previously unreadable deliveries are retried, since the cause may have been a storage or permission error.
    Withdrawn deliveries are only reloaded if they are sent again.
    """
    log.discover(again=loader.never_read)
    with _run_ingest_query(log, loader, numbered) as query:
        query.processAllAvailable()


def follow(
    log: ArrivalLog,
    loader: Loader,
    numbered: bool = False,
    pause_seconds: float = DISCOVERY_INTERVAL_SECONDS,
    retry_seconds: float = RETRY_INTERVAL_SECONDS,
) -> None:
    """Like :func:`ingest_pending_files`, but poll for new files every ``pause_seconds`` until the stream stops or fails.

    Unreadable deliveries are retried at startup and then every ``retry_seconds``.
    """
    log.discover(again=loader.never_read)
    with _run_ingest_query(log, loader, numbered) as query:
        last_retry_time = time.monotonic()
        while not query.awaitTermination(pause_seconds):
            if time.monotonic() - last_retry_time < retry_seconds:
                log.discover()
            else:
                # Drain the backlog first, or pending files would be treated as never read and retried.
                query.processAllAvailable()
                log.discover(again=loader.never_read)
                last_retry_time = time.monotonic()


@contextmanager
def _run_ingest_query(
    log: ArrivalLog, loader: Loader, numbered: bool
) -> Iterator[StreamingQuery]:
    """Run the ingest query on the arrival log with a one-second trigger, and stop it on exit.

    With a Python data source, an ``availableNow`` trigger would stop after replaying an uncommitted micro-batch.
    """
    writer = build_ingest_stream(log.stream(), loader, numbered).trigger(
        processingTime="1 second"
    )
    query = start(log.spark, writer, f"{log.folder}/progress")
    try:
        yield query
    finally:
        query.stop()
