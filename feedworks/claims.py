"""Lease-based exclusive locks on names, for runs that coordinate only through a shared directory.

Each claim is a :class:`CommitLog` entry, so when two runs request the same name concurrently, exactly one acquires
it. Each entry also lists the earlier claims that were still active, so a new run only has to read those.

A claim is a lease that its holder renews with a background heartbeat. If a run dies, its names become available once
the lease expires. Clock skew between the runs and the file system must be small relative to the lease duration.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Iterable
from threading import Event, Thread
from typing import Self

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from feedworks import filesystem
from feedworks.logbook import LogEntry, CommitLog, get_entry_folder

LEASE_SECONDS = 600.0

_RENEWALS_PER_LEASE = 10
# Safety margin: the holder treats its lease as expired well before other runs do.
_LEASE_VALIDITY_RATIO = 0.75
_INITIAL_BACKOFF_SECONDS = 0.05
_MAX_BACKOFF_SECONDS = 2.0
_ALIVE = "alive"
_RELEASED = "released"

logger = logging.getLogger(__name__)


class LeaseExpiredError(RuntimeError):
    """Raised when a lease was not renewed in time, so another run may have acquired its names."""


class LeaseManager:
    """Manages the claims stored in ``folder``."""

    def __init__(
        self, spark: SparkSession, folder: str, lease_seconds: float = LEASE_SECONDS
    ):
        self._book = CommitLog(spark, folder)
        self._lease_seconds = lease_seconds

    def take(self, names: Iterable[str], wait: bool = False) -> Claim:
        """Acquire the ``names`` that no active run holds, possibly none. Use the result as a context manager.

        With ``wait``, block until all names are acquired. They are acquired atomically and none is held while
        waiting, so runs that wait for each other's names cannot deadlock.
        """
        requested = frozenset(names)
        backoff_seconds = _INITIAL_BACKOFF_SECONDS
        while True:
            number, active_claims = self._held()
            available = requested.difference(
                *(entry["names"] for entry in active_claims.values())
            )
            if wait and available != requested:
                time.sleep(backoff_seconds)
                backoff_seconds = min(2 * backoff_seconds, _MAX_BACKOFF_SECONDS)
                continue
            claim = Claim(self._book, number, available, self._lease_seconds)
            entry = {
                "names": sorted(available),
                "lease_seconds": self._lease_seconds,
                "earlier": list(active_claims),
            }
            if not available or self._book.offer(number, entry):
                return claim

    def _held(self) -> tuple[int, dict[int, LogEntry]]:
        """Return the next sequence number and the earlier claims that are neither released nor expired."""
        count, latest = self._book.latest()
        entries = (
            {number: self._book.read(number) for number in latest["earlier"]}
            | {count - 1: latest}
            if count
            else {}
        )
        return count, {
            number: entry
            for number, entry in entries.items()
            if self._is_held(number, entry)
        }

    def _is_held(self, number: int, entry: LogEntry) -> bool:
        mtimes = filesystem.get_modification_times(
            self._book.spark, get_entry_folder(self._book.folder, number)
        )
        return (
            _RELEASED not in mtimes
            and time.time() - max(mtimes.values()) < entry["lease_seconds"]
        )


class Claim:
    """A lease on ``names``, held until the ``with`` block exits. ``number`` is its zero-based sequence number."""

    def __init__(
        self,
        commit_log: CommitLog,
        number: int,
        names: frozenset[str],
        lease_seconds: float,
    ):
        self.number = number
        self.names = names
        self._book = commit_log
        self._folder = get_entry_folder(commit_log.folder, number)
        self._lease_seconds = lease_seconds
        self._renewed_at = time.time()
        self._ended = Event()

    def __enter__(self) -> Self:
        if self.names:
            Thread(target=self._keep_alive, daemon=True).start()
        return self

    def __exit__(self, *_exc_info) -> None:
        self._ended.set()
        if self.names:
            filesystem.make_directory(self._book.spark, f"{self._folder}/{_RELEASED}")

    def is_latest(self) -> bool:
        """Return whether this is the most recent claim in the commit log."""
        return self._book.count() == self.number + 1

    def confirm(self) -> None:
        """Raise :class:`LeaseExpiredError` if the lease may have expired. Call this before every write."""
        if not self._is_trusted():
            raise LeaseExpiredError(
                f"the claim in {self._folder} was not renewed in time"
            )

    def _is_trusted(self) -> bool:
        return (
            time.time() - self._renewed_at < _LEASE_VALIDITY_RATIO * self._lease_seconds
        )

    def _keep_alive(self) -> None:
        """Renew the lease until released. An expired lease is never renewed, as other runs may have seen it expire."""
        while (
            not self._ended.wait(self._lease_seconds / _RENEWALS_PER_LEASE)
            and self._is_trusted()
        ):
            started_at = time.time()
            try:
                filesystem.write_text(self._book.spark, f"{self._folder}/{_ALIVE}", "")
            except Py4JError:
                logger.warning(
                    "could not renew the claim in %s", self._folder, exc_info=True
                )
                continue
            if self._is_trusted():
                self._renewed_at = started_at
