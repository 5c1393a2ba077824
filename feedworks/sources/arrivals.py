"""A persistent log of landed files, and a streaming source that reads its new entries.

Discovery is a Spark job: tasks list the landing folders, the listing is anti-joined with the log, and new or modified
files are committed as the next log entry. The stream's offset is the number of entries. The stream never accesses the
landing folders, so a micro-batch replayed after a restart reads exactly the same rows.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from feedworks import filesystem
from feedworks.frames import union_by_name
from feedworks.logbook import CommitLog, count_entries, get_entry_path
from feedworks.sources.archives import path_to_uri, resolve
from feedworks.sources.listing import (
    JOB_MARKER_PATTERNS,
    FILE_LISTING_SCHEMA,
    list_stable_files,
)

# Once the known files span this many tables, replace those tables with a snapshot of the current listing.
MAX_KNOWN_TABLES = 32

_ARRIVAL_SCHEMA = f"{FILE_LISTING_SCHEMA}, feed string, discovery bigint"


class ArrivalLog:
    """A log, stored in ``folder``, of the files that arrive in ``landing_folders`` (feed name to folder).

    To support senders that upload directly to the final file name, a file is recorded only after it has been
    unmodified for ``quiet_seconds``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        landing_folders: Mapping[str, str],
        ignored: Sequence[str] = JOB_MARKER_PATTERNS,
        quiet_seconds: float = 0,
    ):
        self.spark = spark
        self.folder = filesystem.qualified(spark, folder)
        self._landings = landing_folders
        self._ignored = ignored
        self._quiet_seconds = quiet_seconds
        self._book = CommitLog(spark, _entries_folder(self.folder))

    def discover(self, again: Callable[[DataFrame], DataFrame] | None = None) -> int:
        """Record files that are new or whose size or modification time has changed, and return their count.

        Changes are detected regardless of how old the timestamp is, including files restored to an earlier version.
        Files that ``again`` selects from the listing are recorded even if unchanged. The commit is atomic: a failed
        discovery records nothing, and only one of two concurrent discoveries records a given change.
        """
        listing_df = union_by_name(
            list_stable_files(
                self.spark, landing_folder, self._quiet_seconds, self._ignored
            ).withColumn("feed", F.lit(feed))
            for feed, landing_folder in self._landings.items()
        )
        while True:
            entry_no, latest_entry = self._book.latest()
            new_files_df = listing_df
            known_tables = latest_entry.get("known", [])
            if known_tables:
                known_files_df = get_latest_arrivals(self._read(known_tables))
                if again:
                    known_files_df = known_files_df.join(
                        again(listing_df), ["feed", "location"], "left_anti"
                    )
                new_files_df = listing_df.join(
                    known_files_df, listing_df.columns, "left_anti"
                )
            if not (new_file_count := new_files_df.count()):
                return 0
            arrivals_table = self._store(new_files_df, entry_no)
            known_tables = (
                [*known_tables, arrivals_table]
                if len(known_tables) < MAX_KNOWN_TABLES
                else [self._store(listing_df, entry_no)]
            )
            if self._book.offer(
                entry_no, {"arrived": arrivals_table, "known": known_tables}
            ):
                return new_file_count

    def stream(self) -> DataFrame:
        """Stream the recorded files as :func:`list_files` rows, plus ``feed`` and an increasing ``discovery``."""
        try:
            self.spark.dataSource.register(_ArrivalDataSource)
        except AnalysisException as exc:
            if exc.getCondition() != "DATA_SOURCE_ALREADY_EXISTS":
                raise
        return (
            self.spark.readStream.format(_ArrivalDataSource.name())
            .option("folder", self.folder)
            .load()
        )

    def _store(self, files_df: DataFrame, discovery_no: int) -> str:
        table = f"listings/{uuid.uuid4().hex}"
        files_df.selectExpr("*", f"{discovery_no}L as discovery").hint(
            "rebalance"
        ).write.parquet(f"{self.folder}/{table}")
        return table

    def _read(self, tables: Sequence[str]) -> DataFrame:
        paths = (filesystem.escape_glob(f"{self.folder}/{table}") for table in tables)
        return self.spark.read.schema(_ARRIVAL_SCHEMA).parquet(*paths)


def get_latest_arrivals(files_df: DataFrame) -> DataFrame:
    """Return the latest row per ``feed`` and ``location``, by ``discovery`` if present, otherwise by ``landed_at``."""
    sort_key = F.struct(
        *(name for name in ("discovery", "landed_at") if name in files_df.columns)
    )
    latest_file = F.max_by(
        F.struct(*files_df.drop("discovery").columns), sort_key
    ).alias("file")
    return files_df.groupBy("feed", "location").agg(latest_file).select("file.*")


def _entries_folder(log_folder: str) -> str:
    return f"{log_folder}/entries"


class _ArrivalDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "feedworks_arrivals"

    def schema(self) -> str:
        return _ARRIVAL_SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _ArrivalStreamReader(path_to_uri(self.options["folder"]))


@dataclass
class _ArrivalStreamReader(DataSourceStreamReader):
    """Reads the tables referenced by a range of log entries, with one partition per Parquet file."""

    location: str
    counted: int = 0

    def initialOffset(self) -> dict:
        return {"entries": 0}

    def latestOffset(self) -> dict:
        file_system, folder = resolve(self.location)

        def exists(path: str) -> bool:
            return file_system.get_file_info(path).is_file

        self.counted = count_entries(_entries_folder(folder), exists, self.counted)
        return {"entries": self.counted}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        file_system, folder = resolve(self.location)
        files = []
        for entry_no in range(start["entries"], end["entries"]):
            with file_system.open_input_stream(
                get_entry_path(_entries_folder(folder), entry_no)
            ) as entry_file:
                files += file_system.get_file_info(
                    fs.FileSelector(f"{folder}/{json.load(entry_file)['arrived']}")
                )
        return [
            InputPartition(file.path) for file in files if file.extension == "parquet"
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        with pq.ParquetFile(
            partition.value, filesystem=resolve(self.location)[0]
        ) as parquet_file:
            yield from parquet_file.iter_batches()
