"""Load validated rows into the warehouse with exactly-once semantics.

Two rules make every operation idempotent. A delivery is recorded in the ledger only after its rows are written, and is
skipped from then on. Each stored row also carries its origin (``file_id``, ``row_no``), so a retry can exclude rows
that an interrupted run already wrote.

Two more rules allow concurrent runs, even if they share only the warehouse directory. A run claims a delivery before
reading it, and skips deliveries claimed by another active run. It also writes only while holding the warehouse write
lock, so validation runs in parallel while writes are serialized.

An origin identifies a row only within one version of a delivery. Before a resent file is written, all rows from earlier
versions are therefore deleted, whether or not those loads completed. Versions are never mixed.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from functools import wraps
from itertools import batched, chain, groupby
from operator import attrgetter

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from feedworks.claims import Claim
from feedworks.frames import (
    materialize,
    repartition_small_scan,
    create_local_df,
    rows_if_few,
    union_by_name,
)
from feedworks.functions.numbers import isin_integers
from feedworks.functions.tokens import Cipher
from feedworks.loads.checking import ORIGIN_COLUMNS, Checker
from feedworks.loads.feed import Feed
from feedworks.loads.journal import LoadJournal, utc_now, count_row_outcomes
from feedworks.loads.layouts import with_file_metadata, get_table_layout, with_layout
from feedworks.loads.ledger import (
    FIX_LOG,
    LEDGER,
    PENDING_FILES_TABLE,
    find_pending_deliveries,
    filter_unrecorded_files,
    with_version,
)
from feedworks.loads.row_bitmaps import LOADED_ROWS, LoadedRowTracker
from feedworks.loads.targets import (
    QUARANTINE,
    quarter,
    list_quarter_partitions,
    get_storage_spec,
)
from feedworks.loads.withdrawal import remove_deliveries
from feedworks.operators.ranges import RowRanges
from feedworks.schemas import TableSpec
from feedworks.session import REQUIRED_SETTINGS, run_concurrently, using_settings
from feedworks.sinks.compaction import TARGET_FILE_BYTES, compact_small_files
from feedworks.sinks.indexes import IndexedTable
from feedworks.sinks.warehouse import Warehouse
from feedworks.sources.deliveries import STATUS_READ, DeliverySource
from feedworks.sources.lookups import Lookups
from feedworks.workspace import checkpoint

PATHS_PER_BATCH = 10_000

logger = logging.getLogger(__name__)


def _with_loader_settings(operation: Callable[..., None]) -> Callable[..., None]:
    """Decorate a loader method to run with the Spark settings that its validation rules require."""

    @wraps(operation)
    def wrapper(loader: Loader, *args, **kwargs) -> None:
        with using_settings(loader.warehouse.spark, REQUIRED_SETTINGS):
            operation(loader, *args, **kwargs)

    return wrapper


class Loader:
    """Loads, replays and withdraws ``feeds`` in a warehouse, creating missing tables and setting their limits.

    Deliveries, and the data files within them, are processed in batches of ``paths_per_batch``. This bounds both the
    file metadata that is collected and broadcast and the work lost in a crash.

    A path recorded in the ledger is not read again unless ``replace_resent`` is set. In that case, a delivery whose
    size or timestamp has changed replaces its previous version, which is retained while the new one is unreadable.
    Replacement rewrites the affected quarter partitions and must be rerun if interrupted. Imported ledger entries have
    no version, so their paths are never replaced.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        feeds: Iterable[Feed],
        lookups: Lookups,
        cipher: Cipher,
        journal: LoadJournal | None = None,
        paths_per_batch: int = PATHS_PER_BATCH,
        replace_resent: bool = False,
    ):
        self.warehouse = warehouse
        self.journal = journal or LoadJournal(warehouse)
        self._lookups = lookups
        self._cipher = cipher
        self._checkers = {feed.name: Checker(feed, lookups, cipher) for feed in feeds}
        self._paths_per_batch = paths_per_batch
        self._replace_resent = replace_resent
        self._claims = warehouse.claims("deliveries")
        self._targets = {
            get_storage_spec(validator.feed.target)
            for validator in self._checkers.values()
        }
        with self._turn():
            for spec in self._targets:
                warehouse.set_limits(spec)

    def with_feeds(self, feeds: Iterable[Feed]) -> Loader:
        """Return a loader for the same warehouse with different feed definitions, e.g. with wider columns."""
        settings = self.journal, self._paths_per_batch, self._replace_resent
        return Loader(self.warehouse, feeds, self._lookups, self._cipher, *settings)

    @_with_loader_settings
    def load_files(self, source: DeliverySource, wait: bool = False) -> None:
        """Save the list of deliveries missing from the ledger, then load and record them.

        Deliveries claimed by another run are skipped. With ``wait``, block until that run has recorded them, or take
        them over if it has crashed.
        """
        with self._turn(PENDING_FILES_TABLE) as listing_lock:
            pending_df = self._unrecorded(with_version(self._own(source.listing)))
            self.warehouse.replace(
                PENDING_FILES_TABLE, find_pending_deliveries(pending_df, None)
            )
        for batch in _iter_batches(pending_df, "path", self._paths_per_batch):
            with self._claim(batch, wait) as claim:
                claimed_rows = [
                    row
                    for row in batch
                    if _claim_name(row.feed, row.path) in claim.names
                ]
                claimed_df = create_local_df(
                    self.warehouse.spark, claimed_rows, pending_df.schema
                )
                # If the lock was acquired since listing, another run may have recorded a delivery and released its claim.
                if not listing_lock.is_latest():
                    with self._turn():
                        claimed_df = self._unrecorded(claimed_df)
                self._load_claimed(source, claimed_df, claim)
        self._refresh_indexes()

    @_with_loader_settings
    def load_table(
        self,
        feed_name: str,
        source_name: str,
        source_df: DataFrame,
        row_id_col: str,
        wait: bool = False,
    ) -> None:
        """Incrementally load a catalog or database table, skipping row IDs that earlier runs stored or rejected.

        New rows may have any non-null ID in ``row_id_col``. If there are no new rows, only that column is read. A run
        is recorded in the ledger if it is the first or finds new rows. The table is claimed like a file delivery.
        """
        layout_df = get_table_layout(
            source_df, row_id_col, source_name, self._checkers[feed_name].feed
        )
        source_metadata = layout_df.first()
        with self._claim([source_metadata], wait) as claim:
            if not claim.names:
                return
            with self._turn(LOADED_ROWS):
                tracker = LoadedRowTracker(
                    self.warehouse, source_metadata.file_id, self.journal.ledger()
                )
            new_rows = tracker.missing_from(source_df, row_id_col)
            if new_rows is None:
                return
            non_null_id = F.coalesce(
                row_id_col,
                F.raise_error(f"{source_name} has a row without a {row_id_col}"),
            )
            input_dfs = {feed_name: new_rows.rows.withColumn(row_id_col, non_null_id)}
            validated_dfs = self._checked(
                input_dfs,
                lambda validator, df: validator.check_table(df, row_id_col, layout_df),
            )
            counts = self._tally(validated_dfs)
            run_timestamp = utc_now()
            with self._turn(LOADED_ROWS):
                claim.confirm()
                self.journal.begin([source_metadata])
                tracker.announce(validated_dfs[feed_name], run_timestamp)
                self._store(
                    validated_dfs,
                    counts,
                    (
                        self._earlier(validated_dfs, counts)
                        if new_rows.may_be_stored
                        else None
                    ),
                )
                claim.confirm()
                self.journal.record(
                    self.journal.report([source_metadata], counts, run_timestamp)
                )
        self._refresh_indexes()

    @_with_loader_settings
    def replay_ranges(self, source: DeliverySource, ranges_df: DataFrame) -> None:
        """Reload the lines in ``file_name, row_from, row_to`` ranges, regardless of their files' ledger status."""
        listing_df = self._own(source.listing)
        with self._turn(PENDING_FILES_TABLE):
            self.warehouse.replace(
                PENDING_FILES_TABLE,
                find_pending_deliveries(listing_df, None, [FIX_LOG]),
            )
        failed_ranges = RowRanges(ranges_df, "file_name")

        def validate_failed_lines(validator: Checker, files_df: DataFrame) -> DataFrame:
            return validator.check_lines(failed_ranges.select(source.lines(files_df)))

        for batch in _iter_batches(listing_df, "path", self._paths_per_batch):
            opened_df = with_file_metadata(
                source.open(
                    create_local_df(self.warehouse.spark, batch, listing_df.schema)
                )
            )
            for layout_dfs in self._layouts(
                opened_df.join(failed_ranges.keys(), "file_name", "left_semi")
            ):
                validated_dfs = self._checked(layout_dfs, validate_failed_lines)
                with self._turn():
                    self.journal.begin(_collect_files(layout_dfs))
                    self._settle(validated_dfs)
        self._refresh_indexes()

    @_with_loader_settings
    def replay_quarantine(self) -> None:
        """Revalidate quarantined rows against the current feed definitions, without reading the source files."""
        with self._turn():
            feed_names = (
                self._quarantined(self._checkers).agg(F.collect_set("feed")).first()[0]
            )
            rejected_dfs = {
                name: repartition_small_scan(self._quarantined([name]), *ORIGIN_COLUMNS)
                for name in feed_names
            }
            if rejected_dfs:
                self._settle(self._checked(rejected_dfs, Checker.check_again))
        self._refresh_indexes()

    def withdraw(self, paths: DataFrame | Iterable[str]) -> None:
        """Delete deliveries, given as a list or a ``path`` column, from the targets, the quarantine and the ledger.

        They become pending again, so the next load reads whatever is then at those paths. Loads in progress are waited
        for, and partial writes from crashed loads are deleted. Unknown paths and other feeds' files are ignored. The
        operation is idempotent and must be rerun if interrupted.
        """
        spark = self.warehouse.spark
        paths_df = (
            paths
            if isinstance(paths, DataFrame)
            else create_local_df(spark, zip(paths), "path string")
        )
        for batch in _iter_batches(
            paths_df.select("path").dropna().distinct(), "path", self._paths_per_batch
        ):
            delivery_keys = [
                (feed, path) for (path,) in batch for feed in self._checkers
            ]
            with self._claims.take(
                (_claim_name(*key) for key in delivery_keys), wait=True
            ), self._turn():
                self._remove(delivery_keys)
        self._refresh_indexes()

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact small files in the targets and the quarantine without changing any rows.

        Safe to run alongside other runs, whose writes block while a table is being rewritten.
        """
        for spec in (*self._targets, QUARANTINE):
            with self._turn():
                merged_counts = compact_small_files(
                    self.warehouse, spec, ORIGIN_COLUMNS, file_bytes
                )
            self.journal.log(
                ("INFO", f"Merged {merged_counts[name]} files of {name} in {spec.name}")
                for name in merged_counts
            )
        self._refresh_indexes()

    def superseded_folders(self) -> list[str]:
        """Return the :meth:`Warehouse.superseded_folders` of all tables that the loader writes."""
        tables = *self._targets, QUARANTINE, LEDGER, PENDING_FILES_TABLE
        return sorted(
            chain.from_iterable(map(self.warehouse.superseded_folders, tables))
        )

    def never_read(self, listing_df: DataFrame) -> DataFrame:
        """Return the pending files in a listing, excluding those whose current version was withdrawn or started."""
        with self._turn():
            pending_df = self._unrecorded(with_version(self._own(listing_df)))
        return pending_df.join(
            self.journal.begun(), ["feed", "path", "version"], "left_anti"
        ).select(*listing_df.columns)

    def _own(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col("feed").isin(list(self._checkers)))

    def _unrecorded(self, listing_df: DataFrame) -> DataFrame:
        return materialize(
            filter_unrecorded_files(
                listing_df, self.journal.ledger(), by_version=self._replace_resent
            )
        )

    def _turn(self, *extra_tables: TableSpec) -> AbstractContextManager[Claim]:
        return self.warehouse.turn(*self._targets, QUARANTINE, LEDGER, *extra_tables)

    def _claim(self, deliveries: Iterable[Row], wait: bool) -> Claim:
        paths_by_claim = {
            _claim_name(row.feed, row.path): row.path for row in deliveries
        }
        claim = self._claims.take(paths_by_claim, wait)
        for name in sorted(paths_by_claim.keys() - claim.names):
            logger.info("Delivery %s is left to another run", paths_by_claim[name])
        return claim

    def _load_claimed(
        self, source: DeliverySource, claimed_df: DataFrame, claim: Claim
    ) -> None:
        entries_df = None
        superseded_keys = self.journal.superseded(claimed_df)
        for layout_dfs in self._layouts(with_file_metadata(source.open(claimed_df))):
            validated_dfs = self._checked(
                layout_dfs,
                lambda validator, files_df: validator.check_lines(
                    source.lines(files_df)
                ),
            )
            files, counts = _collect_files(layout_dfs), self._tally(validated_dfs)
            with self._turn():
                claim.confirm()
                if replaced_keys := superseded_keys.intersection(
                    (file.feed, file.path) for file in files
                ):
                    self._remove(replaced_keys)
                    superseded_keys -= replaced_keys
                self.journal.begin(files)
                self._store(
                    validated_dfs,
                    counts,
                    self._earlier(
                        validated_dfs, counts, {count.quarter for count in counts}
                    ),
                )
            report_df = self.journal.report(files, counts)
            entries_df = (
                report_df
                if entries_df is None
                else checkpoint(entries_df.union(report_df))
            )
        # Record an archive in the ledger only after all of its members have been written.
        if entries_df is not None:
            with self._turn():
                claim.confirm()
                self.journal.record(entries_df)

    def _remove(self, delivery_keys: Iterable[tuple[str, str]]) -> None:
        deliveries_df = create_local_df(
            self.warehouse.spark, delivery_keys, "feed string, path string"
        )
        remove_deliveries(self.journal, self._targets, deliveries_df)

    def _refresh_indexes(self) -> None:
        for spec in self._targets:
            IndexedTable(self.warehouse, spec).refresh()

    def _layouts(self, opened_df: DataFrame) -> Iterator[dict[str, DataFrame]]:
        """Yield each batch's readable files and their layouts, keyed by feed. Unreadable files stay pending."""
        spark = self.warehouse.spark
        for batch in _iter_batches(opened_df, "file_id", self._paths_per_batch):
            readable_by_feed, errors = defaultdict(list), []
            for file in batch:
                if file.status == STATUS_READ:
                    readable_by_feed[file.feed].append(file)
                else:
                    errors.append(
                        ("CRITICAL", f"Delivery {file.path} is {file.status}")
                    )
            self.journal.log(errors)
            if readable_by_feed:
                yield {
                    name: with_layout(
                        create_local_df(spark, files, opened_df.schema),
                        self._checkers[name].feed,
                    )
                    for name, files in readable_by_feed.items()
                }

    def _checked(
        self,
        input_dfs: Mapping[str, DataFrame],
        validate: Callable[[Checker, DataFrame], DataFrame],
    ) -> dict[str, DataFrame]:
        """Validate and checkpoint each feed's input, so the rules are evaluated once for all of a batch's writes."""
        spark = self.warehouse.spark
        return run_concurrently(
            spark,
            lambda name, df: checkpoint(validate(self._checkers[name], df)),
            input_dfs,
        )

    def _tally(self, validated_dfs: Mapping[str, DataFrame]) -> list[Row]:
        return union_by_name(
            count_row_outcomes(df, target)
            for target, df in self._by_target(validated_dfs).items()
        ).collect()

    def _earlier(
        self,
        validated_dfs: Mapping[str, DataFrame],
        counts: Sequence[Row],
        quarters: Iterable[str] | None = None,
    ) -> DataFrame | None:
        """Return the origins already written for the files in ``counts``, or ``None`` if there are none.

        Searches the quarantine and the targets' ``quarters`` partitions (all partitions by default).
        """
        stored_dfs = [
            *(
                self._stored(target, quarters)
                for target in self._by_target(validated_dfs)
            ),
            self._quarantined(validated_dfs),
        ]
        origins_df = union_by_name(df.select(*ORIGIN_COLUMNS) for df in stored_dfs)
        origins_df = origins_df.filter(
            isin_integers("file_id", {count.file_id for count in counts})
        )
        return None if origins_df.isEmpty() else origins_df

    def _store(
        self,
        validated_dfs: Mapping[str, DataFrame],
        counts: Sequence[Row],
        existing_df: DataFrame | None,
    ) -> None:
        """Append validated rows to their targets or the quarantine, skipping origins found in ``existing_df``."""
        dfs_by_target = self._by_target(validated_dfs)
        if existing_df is not None:
            dfs_by_target = {
                target: df.join(existing_df, list(ORIGIN_COLUMNS), "left_anti")
                for target, df in dfs_by_target.items()
            }
        output_dfs = _get_accepted_rows(dfs_by_target)
        if any(count.reason for count in counts):
            output_dfs[QUARANTINE] = _get_rejected_rows(dfs_by_target).hint("rebalance")
        run_concurrently(self.warehouse.spark, self.warehouse.append, output_dfs)

    def _settle(self, validated_dfs: Mapping[str, DataFrame]) -> None:
        """Append valid retried rows missing from their target, and only then remove them from the quarantine.

        Rows that still fail validation or were not retried remain quarantined.
        """
        unstored_dfs = {
            target: df.join(
                self._stored(target, list_quarter_partitions(df, target)),
                list(ORIGIN_COLUMNS),
                "left_anti",
            )
            for target, df in self._by_target(validated_dfs).items()
        }
        run_concurrently(
            self.warehouse.spark,
            self.warehouse.append,
            _get_accepted_rows(unstored_dfs),
        )
        retried_df = union_by_name(
            df.select(*ORIGIN_COLUMNS) for df in validated_dfs.values()
        )
        not_retried_df = self._quarantined(validated_dfs).join(
            retried_df, list(ORIGIN_COLUMNS), "left_anti"
        )
        remaining_df = not_retried_df.unionByName(_get_rejected_rows(unstored_dfs))
        self.warehouse.replace(
            QUARANTINE, remaining_df.hint("rebalance"), partitions=validated_dfs
        )

    def _by_target(
        self, validated_dfs: Mapping[str, DataFrame]
    ) -> dict[TableSpec, DataFrame]:
        dfs_by_target = defaultdict(list)
        for name, df in validated_dfs.items():
            dfs_by_target[self._checkers[name].feed.target].append(df)
        return {target: union_by_name(dfs) for target, dfs in dfs_by_target.items()}

    def _stored(self, target: TableSpec, quarters: Iterable[str] | None) -> DataFrame:
        df = self.warehouse.read(target.name)
        return (
            df if quarters is None else df.filter(F.col("quarter").isin(list(quarters)))
        )

    def _quarantined(self, feed_names: Iterable[str]) -> DataFrame:
        return self.warehouse.read(QUARANTINE.name).filter(
            F.col("feed").isin(list(feed_names))
        )


def _claim_name(feed: str, path: str) -> str:
    return f"{feed}:{path}"


def _collect_files(layout_dfs: Mapping[str, DataFrame]) -> list[Row]:
    return [file for files_df in layout_dfs.values() for file in files_df.collect()]


def _iter_batches(df: DataFrame, key_col: str, batch_size: int) -> Iterator[list[Row]]:
    """Fetch rows to the driver in batches of up to ``batch_size`` distinct keys."""
    if (collected_rows := rows_if_few(df)) is None:
        sorted_rows = (
            df.repartition(key_col).sortWithinPartitions(key_col).toLocalIterator()
        )
    else:
        sorted_rows = sorted(collected_rows, key=attrgetter(key_col))
    groups = (list(group) for _, group in groupby(sorted_rows, attrgetter(key_col)))
    return (list(chain.from_iterable(batch)) for batch in batched(groups, batch_size))


def _get_accepted_rows(
    dfs_by_target: Mapping[TableSpec, DataFrame],
) -> dict[TableSpec, DataFrame]:
    return {
        get_storage_spec(target): df.filter("reason is null").withColumn(
            "quarter", quarter(target)
        )
        for target, df in dfs_by_target.items()
    }


def _get_rejected_rows(dfs_by_target: Mapping[TableSpec, DataFrame]) -> DataFrame:
    return union_by_name(
        df.selectExpr(*QUARANTINE.columns) for df in dfs_by_target.values()
    ).filter("reason is not null")
