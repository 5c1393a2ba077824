"""Record run metadata: ledger entries, write-ahead notes, and a run log that repair mode can parse.

Every batch appends one small file to the ledger and one to the write-ahead notes, and reads all earlier ones. Both are
therefore compacted periodically; otherwise a stream would slow down with every micro-batch.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from feedworks import filesystem
from feedworks.frames import create_local_df
from feedworks.loads.ledger import LEDGER
from feedworks.loads.targets import quarter
from feedworks.logbook import CommitLog
from feedworks.operators.load_errors import OVERFLOW_MESSAGE
from feedworks.schemas import TableSpec
from feedworks.sinks.warehouse import Warehouse

# Number of writes after which the ledger or the write-ahead notes are compacted.
MAX_SMALL_WRITES = 32

_NOTE_PREFIX = "note-"
_NOTE_SCHEMA = {
    "feed": "string",
    "path": "string",
    "file_id": "bigint",
    "version": "bigint",
}

logger = logging.getLogger(__name__)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the ledger and run logs."""
    return datetime.now(UTC).replace(tzinfo=None)


def count_row_outcomes(validated_df: DataFrame, target: TableSpec) -> DataFrame:
    """Count validated rows by file, quarter, reason and column. Produces at most a few dozen rows per file."""
    return validated_df.groupBy(
        "file_id", quarter(target).alias("quarter"), "reason", "column_name"
    ).agg(
        F.count("*").alias("rows"),
        F.min("row_no").alias("row_from"),
        F.max("row_no").alias("row_to"),
        F.max("actual_length").alias("actual_length"),
        F.max("max_length").alias("max_length"),
    )


class LoadJournal:
    """Records processed files in the warehouse ledger and, if ``log_folder`` is set, in a run log in that folder."""

    def __init__(self, warehouse: Warehouse, log_folder: str | None = None):
        self.warehouse = warehouse
        self.log_folder = log_folder
        self._gatherings = CommitLog(
            warehouse.spark, f"{warehouse.location}/_begun.gatherings"
        )

    def ledger(self) -> DataFrame:
        """Read all ledger entries."""
        return self.warehouse.read(LEDGER.name)

    def begin(self, files: Iterable[Row]) -> None:
        """Record a write-ahead note for these files, so that their rows can be found even if the run crashes.

        The caller must hold the warehouse lock.
        """
        spark = self.warehouse.spark
        notes = {
            json.dumps({name: file[name] for name in _NOTE_SCHEMA}) for file in files
        }
        write_count = sum(
            name.startswith(_NOTE_PREFIX)
            for name in filesystem.children(spark, self._notes_folder())
        )
        if write_count >= MAX_SMALL_WRITES:
            self._gather_notes()
        filesystem.write_text(
            spark,
            f"{self._notes_folder()}/{_NOTE_PREFIX}{uuid.uuid4().hex}.json",
            "\n".join(notes),
        )

    def begun(self) -> DataFrame:
        """Return ``feed, path, file_id, version`` for every file recorded by :meth:`begin`.

        Partially written notes are safe to ignore because rows are only stored once the note is complete.
        """
        filesystem.make_directory(self.warehouse.spark, folder := self._notes_folder())
        reader = self.warehouse.spark.read.schema(
            ", ".join(f"{name} {data_type}" for name, data_type in _NOTE_SCHEMA.items())
        )
        return reader.option("ignoreCorruptFiles", True).json(
            filesystem.escape_glob(folder)
        )

    def superseded(self, listing_df: DataFrame) -> set[tuple[str, str]]:
        """Return ``(feed, path)`` for each listed delivery for which a load of a different version was ever started."""
        if not filesystem.exists(self.warehouse.spark, self._notes_folder()):
            return set()
        started_df = (
            self.begun()
            .withColumnRenamed("version", "begun_version")
            .join(listing_df, ["feed", "path"])
        )
        return set(
            map(
                tuple,
                started_df.filter("version != begun_version")
                .select("feed", "path")
                .distinct()
                .collect(),
            )
        )

    def record(self, entries: DataFrame) -> None:
        """Atomically add ledger entries for files whose rows have been stored.

        The caller must hold the warehouse lock.
        """
        ledger_df = self.ledger()
        if (
            sum(
                "/part-00000-" in file
                for file in filesystem.list_input_files(ledger_df)
            )
            < MAX_SMALL_WRITES
        ):
            self.warehouse.append(LEDGER, entries.coalesce(1))
        else:
            self.warehouse.replace(
                LEDGER, ledger_df.unionByName(entries).hint("rebalance")
            )

    def report(
        self,
        files: Sequence[Row],
        outcome_counts: Sequence[Row],
        processed_at: datetime | None = None,
    ) -> DataFrame:
        """Log the results of validated ``files`` from :func:`count_row_outcomes` and return their ledger entries."""
        processed_at = processed_at or utc_now()
        counts_by_file = defaultdict(list)
        for count in outcome_counts:
            counts_by_file[count.file_id].append(count)
        entries, messages = [], []
        for file in {file.file_id: file for file in files}.values():
            reject_counts = [
                count for count in counts_by_file[file.file_id] if count.reason
            ]
            rows_rejected = sum(count.rows for count in reject_counts)
            rows_loaded = (
                sum(count.rows for count in counts_by_file[file.file_id])
                - rows_rejected
            )
            status = "refused" if file.refusal else "loaded"
            outcome = status, rows_loaded, rows_rejected
            entries.append(
                (
                    file.path,
                    processed_at,
                    file.feed,
                    file.file_id,
                    file.file_name,
                    *outcome,
                    file.version,
                )
            )
            messages.append(
                (
                    "INFO",
                    f"File {file.file_name} {status}: {rows_loaded} rows stored, {rows_rejected} rejected",
                )
            )
            messages += [
                ("ERROR", _format_failure_message(file.file_name, count))
                for count in reject_counts
            ]
        self.log(messages)
        return create_local_df(self.warehouse.spark, entries, LEDGER.ddl)

    def log(self, messages: Iterable[tuple[str, str]]) -> None:
        """Append ``(level, message)`` entries to the run log. Messages must never contain source data values."""
        lines = [
            f"{utc_now():%Y-%m-%d %H:%M:%S}|feedworks|loader|{level}|>{text}"
            for level, text in messages
        ]
        for line in lines:
            logger.info(line)
        if self.log_folder and lines:
            log_df = create_local_df(
                self.warehouse.spark, [(line,) for line in lines], "line string"
            )
            log_df.coalesce(1).write.mode("append").text(self.log_folder)

    def _notes_folder(self) -> str:
        return f"{self.warehouse.location}/{self._gatherings.latest()[1].get('folder', '_begun')}"

    def _gather_notes(self) -> None:
        """Compact the write-ahead notes into a new folder, which replaces the current one only once fully written."""
        folder = f"_begun.{uuid.uuid4().hex}"
        self.begun().dropna("all").distinct().write.json(
            f"{self.warehouse.location}/{folder}"
        )
        self._gatherings.offer(self._gatherings.count(), {"folder": folder})


def _format_failure_message(file_name: str, count: Row) -> str:
    if count.reason == "too_long":
        return OVERFLOW_MESSAGE.format(file_name=file_name, **count.asDict())
    cause = " in ".join(filter(None, [count.reason, count.column_name]))
    return f"Rejected {count.rows} rows of {file_name} from {count.row_from} to {count.row_to}: {cause}"
