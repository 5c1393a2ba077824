"""Configured load jobs, run by name. ``conf/feeds.example.toml`` shows every setting."""

from __future__ import annotations

import os
import pkgutil
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.claims import LEASE_SECONDS
from feedworks.functions.tokens import Cipher
from feedworks.loads.carriers import FEEDS
from feedworks.loads.feed import Feed, fixed_month, month_by_file_name
from feedworks.loads.journal import LoadJournal
from feedworks.loads.ledger import FIX_LOG, RUN_NEW
from feedworks.loads.loader import Loader
from feedworks.loads.targets import get_storage_spec
from feedworks.operators.load_errors import parse_overflow_errors
from feedworks.schemas import TableSpec
from feedworks.sinks.indexes import IndexedTable
from feedworks.sinks.warehouse import Warehouse
from feedworks.sources.arrivals import ArrivalLog
from feedworks.sources.database import Database, JdbcDatabase
from feedworks.sources.deliveries import DeliverySource, LandedFileSource, StoredLines
from feedworks.sources.listing import list_stable_files
from feedworks.sources.lookups import Lookups
from feedworks.sources.run_log import parse_error_entries, read_log_files
from feedworks.sources.sqlite import SqliteDatabase
from feedworks.streaming.ingest import ingest_pending_files, follow

RETRY_QUARANTINE = "retry_quarantine"
MODES = (RUN_NEW, FIX_LOG, RETRY_QUARANTINE)


@dataclass(frozen=True)
class Source:
    """A job's data source. Exactly one of ``folder``, ``unpacked`` and ``table`` must be set.

    ``folder`` is searched recursively for deliveries, whose lines include their own row numbers if ``numbered``.
    ``unpacked`` is a folder with the Parquet tables ``feed_files`` and ``feed_lines``. ``table`` holds source rows
    numbered by ``row_id``; it is read from ``database`` if set, otherwise from the catalog.

    A file in ``folder`` is skipped until it has been unmodified for ``quiet_seconds``. With ``replace_resent``, a
    delivery that changes after being loaded is reloaded, replacing its earlier rows.
    """

    folder: str | None = None
    unpacked: str | None = None
    table: str | None = None
    numbered: bool = False
    row_id: str = "row_id"
    database: Mapping[str, Any] | None = field(default=None, repr=False)
    quiet_seconds: float = 0
    replace_resent: bool = False

    def __post_init__(self):
        if [self.folder, self.unpacked, self.table].count(None) != 2:
            raise ValueError("a source is exactly one of: folder, unpacked, table")

    def deliveries(self, spark: SparkSession, feed: Feed) -> DeliverySource:
        """Return the deliveries of a file source."""
        if self.unpacked:
            return StoredLines.read(spark, self.unpacked)
        files_df = list_stable_files(spark, self.folder, self.quiet_seconds)
        return LandedFileSource(
            files_df.withColumn("feed", F.lit(feed.name)), self.numbered
        )

    def rows(self, spark: SparkSession) -> DataFrame:
        """Read the rows of a table source."""
        if self.database is None:
            return spark.table(self.table)
        return _connect(**self.database).read_table(
            spark, self.table, split_by=self.row_id
        )


@dataclass(frozen=True)
class Job:
    """A feed, with its configured target and month, and its source."""

    feed: Feed
    source: Source


@dataclass(frozen=True)
class Configuration:
    """Warehouse settings, lookup and run log folders, job definitions, and each table's index columns."""

    database: str
    location: str
    lookups: str
    logs: str
    jobs: Mapping[str, Job]
    indexes: Mapping[str, Mapping[str, Sequence[str]]] = field(default_factory=dict)
    lease_seconds: float = LEASE_SECONDS

    @classmethod
    def read(cls, path: str) -> Configuration:
        """Read the configuration from a TOML file."""
        with open(path, "rb") as config_file:
            return cls.parse(tomllib.load(config_file))

    @classmethod
    def parse(cls, settings: Mapping[str, Any]) -> Configuration:
        """Build a configuration from the sections ``warehouse``, ``jobs`` and, optionally, ``tables`` and ``indexes``."""
        tables = {
            name: TableSpec.declare(name, **table)
            for name, table in settings.get("tables", {}).items()
        }
        jobs = {
            name: _build_job(tables, **job) for name, job in settings["jobs"].items()
        }
        return cls(
            **settings["warehouse"], jobs=jobs, indexes=settings.get("indexes", {})
        )

    def check_request(
        self, job_name: str, mode: str = RUN_NEW, log_name: str | None = None
    ) -> None:
        """Raise ``ValueError`` unless the job and mode are known and ``log_name`` is set exactly in ``fix_log`` mode."""
        if job_name not in self.jobs:
            raise ValueError(
                f"unknown job {job_name!r}; choose from {', '.join(self.jobs)}"
            )
        if mode not in MODES:
            raise ValueError(f"unknown mode {mode!r}; choose from {', '.join(MODES)}")
        if (mode == FIX_LOG) != bool(log_name):
            raise ValueError(f"a log name is needed in mode {FIX_LOG}, and only there")


def run_job(
    spark: SparkSession,
    config: Configuration,
    job_name: str,
    mode: str = RUN_NEW,
    log_name: str | None = None,
    *,
    key: str,
) -> str:
    """Run a configured job with the tokenization ``key`` and return the run log name.

    ``run_new`` loads new files or rows. ``fix_log`` reloads the row ranges with length overflow errors in the log
    ``log_name``. ``retry_quarantine`` revalidates all of the job's rejected rows, which is also how a table source
    is repaired.
    """
    config.check_request(job_name, mode, log_name)
    feed = config.jobs[job_name].feed
    source = config.jobs[job_name].source
    loader, run_log_name = _create_job_loader(spark, config, job_name, mode, key)
    if mode == RUN_NEW and source.table:
        loader.load_table(
            feed.name, f"table:{source.table}", source.rows(spark), source.row_id
        )
    elif mode == RUN_NEW:
        loader.load_files(source.deliveries(spark, feed))
    elif mode == FIX_LOG and not source.table:
        ranges_df = parse_overflow_errors(
            parse_error_entries(read_log_files(spark, f"{config.logs}/{log_name}"))
        )
        loader.replay_ranges(source.deliveries(spark, feed), ranges_df)
    else:
        loader.replay_quarantine()
    return run_log_name


def follow_job(
    spark: SparkSession,
    config: Configuration,
    job_name: str,
    pause_seconds: float | None = None,
    *,
    key: str,
) -> str:
    """Ingest a job's landing folder as a stream, either once or continuously with ``pause_seconds`` between polls."""
    config.check_request(job_name)
    feed = config.jobs[job_name].feed
    source = config.jobs[job_name].source
    if source.folder is None:
        raise ValueError(f"job {job_name} has no landing folder to follow")
    loader, run_log_name = _create_job_loader(spark, config, job_name, "follow", key)
    arrivals_folder = f"{loader.warehouse.location}/_arrivals/{job_name}"
    arrival_log = ArrivalLog(
        spark,
        arrivals_folder,
        {feed.name: source.folder},
        quiet_seconds=source.quiet_seconds,
    )
    if pause_seconds is None:
        ingest_pending_files(arrival_log, loader, source.numbered)
    else:
        follow(arrival_log, loader, source.numbered, pause_seconds)
    return run_log_name


def roll_back_deliveries(
    spark: SparkSession,
    config: Configuration,
    job_name: str,
    paths: Sequence[str],
    *,
    key: str,
) -> str:
    """Remove a job's deliveries, identified by their ledger paths, from the warehouse. Return the run log name."""
    config.check_request(job_name)
    loader, run_log_name = _create_job_loader(spark, config, job_name, "withdraw", key)
    loader.withdraw(paths)
    return run_log_name


def compact_job(
    spark: SparkSession, config: Configuration, job_name: str, *, key: str
) -> list[str]:
    """Compact the small files in a job's tables and return the folders those tables no longer reference."""
    config.check_request(job_name)
    loader, _ = _create_job_loader(spark, config, job_name, "compact", key)
    loader.compact()
    return loader.superseded_folders()


def find_rows(
    spark: SparkSession,
    config: Configuration,
    table: str,
    index: str,
    values: Sequence[str],
    *,
    key: str,
) -> DataFrame:
    """Look up the rows of a loaded table whose index columns match ``values``. Pass identifiers as plaintext."""
    feeds = [job.feed for job in config.jobs.values() if job.feed.target.name == table]
    if not feeds or len(config.indexes.get(table, {}).get(index, ())) != len(values):
        raise ValueError(
            f"no job loads a table {table} that has an index {index} on {len(values)} columns"
        )
    cipher = Cipher(spark, key)
    identifiers = {column for feed in feeds for column in feed.identifiers}
    column_values = zip(config.indexes[table][index], map(F.lit, values))
    lookup_key_df = spark.range(1).select(
        *(
            cipher.tokenize(value) if name in identifiers else value
            for name, value in column_values
        )
    )
    warehouse = _warehouse(spark, config)
    storage_spec = get_storage_spec(feeds[0].target)
    warehouse.create(storage_spec)
    return IndexedTable(warehouse, storage_spec).find(index, *lookup_key_df.first())


def _warehouse(spark: SparkSession, config: Configuration) -> Warehouse:
    return Warehouse(spark, config.database, config.location, config.lease_seconds)


def _create_job_loader(
    spark: SparkSession, config: Configuration, job_name: str, mode: str, key: str
) -> tuple[Loader, str]:
    """Create a job's loader and its target's configured indexes. Return the loader and its run log name."""
    feed = config.jobs[job_name].feed
    warehouse = _warehouse(spark, config)
    run_log_name = f"{job_name}/logs_{datetime.now(UTC):%Y_%m_%d_%H_%M_%S_%f}"
    journal = LoadJournal(warehouse, f"{config.logs}/{run_log_name}")
    journal.log([("INFO", f"Job {job_name} started in mode {mode}")])
    loader_args = [feed], Lookups(spark, config.lookups), Cipher(spark, key)
    loader = Loader(
        warehouse,
        *loader_args,
        journal,
        replace_resent=config.jobs[job_name].source.replace_resent,
    )
    if feed.target.name in config.indexes:
        IndexedTable(warehouse, get_storage_spec(feed.target)).create_indexes(
            config.indexes[feed.target.name]
        )
    return loader, run_log_name


def _build_job(
    tables: Mapping[str, TableSpec],
    feed: str,
    source: Mapping[str, Any],
    target: str | None = None,
    month: str | Mapping[str, str] | None = None,
    encoding: str | None = None,
) -> Job:
    definition = pkgutil.resolve_name(feed) if ":" in feed else FEEDS[feed]
    if target:
        definition = replace(definition, target=tables[target])
    if encoding:
        definition = replace(definition, encoding=encoding)
    if month:
        definition = definition.dated_by(
            fixed_month(month) if isinstance(month, str) else month_by_file_name(month)
        )
    return Job(definition, Source(**source))


def _connect(
    url: str | None = None, properties: Mapping[str, str] | None = None, **settings: Any
) -> Database:
    """Return the database for a JDBC ``url`` or SQLite ``path``, expanding ``${NAME}`` environment variables for JDBC."""
    if url is None:
        return SqliteDatabase(**settings)
    expanded_properties = {
        name: os.path.expandvars(value) for name, value in (properties or {}).items()
    }
    return JdbcDatabase(os.path.expandvars(url), expanded_properties, **settings)
