"""A file-based commit log that lets processes sharing only storage agree on the order of events.

Writers use optimistic concurrency control: each reads the latest entry and tries to commit the next one. On a conflict,
it reads the competing entry and retries. This requires a file system with atomic directory renames, such as HDFS, a
POSIX mount or an object store with a hierarchical namespace. On other file systems, only one process may write at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from feedworks import filesystem

LogEntry = dict[str, Any]


class CommitLog:
    """An append-only log of small, immutable JSON entries, numbered consecutively from 0."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._counted = 0

    def count(self) -> int:
        """Return the number of entries, which is also the next sequence number."""
        self._counted = count_entries(
            self.folder, lambda path: filesystem.exists(self.spark, path), self._counted
        )
        return self._counted

    def read(self, number: int) -> LogEntry:
        """Read the entry with the given sequence number, which must exist."""
        return json.loads(
            filesystem.read_text(self.spark, get_entry_path(self.folder, number))
        )

    def latest(self) -> tuple[int, LogEntry]:
        """Return the next sequence number and the latest entry, or an empty dict if the log has no entries."""
        count = self.count()
        return count, self.read(count - 1) if count else {}

    def offer(self, number: int, entry: LogEntry) -> bool:
        """Try to commit ``entry`` at this sequence number. Return ``False`` if another writer committed first."""
        writer_id = uuid.uuid4().hex
        filesystem.create_file_if_absent(
            self.spark,
            get_entry_path(self.folder, number),
            json.dumps({**entry, "writer": writer_id}),
        )
        return self.read(number)["writer"] == writer_id


def get_entry_folder(folder: str, number: int) -> str:
    """Return the entry's own directory, where its writer may store additional files."""
    return f"{folder}/{number:012d}"


def get_entry_path(folder: str, number: int) -> str:
    """Return the path of an entry's JSON file."""
    return f"{get_entry_folder(folder, number)}/entry.json"


def count_entries(
    folder: str, exists: Callable[[str], bool], lower_bound: int = 0
) -> int:
    """Count entries with an exponential search, which avoids listing a large log directory."""
    step = 1
    while exists(get_entry_path(folder, lower_bound + step - 1)):
        lower_bound, step = lower_bound + step, 2 * step
    search_range = range(lower_bound, lower_bound + step - 1)
    return lower_bound + bisect_left(
        search_range,
        True,
        key=lambda number: not exists(get_entry_path(folder, number)),
    )
