"""Secondary indexes for looking up rows by different keys without duplicating the table.

An index is a separate narrow table that maps each key hash to the data files containing that key. It is bucketed and
sorted by the hash, so a point lookup reads a few pages of one bucket and then only the matching data files. A key has
one entry per file regardless of its row count, so frequent placeholder values do not skew a bucket.

Data files are immutable, so an index only needs to track which files it covers. Lookups also scan files that are not
indexed yet and ignore files that are no longer in the table. Results therefore always match a full table scan, even
after another writer appends or replaces rows, or a refresh fails partway through.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks import filesystem
from feedworks.frames import create_local_df, union_by_name
from feedworks.functions.numbers import isin_integers
from feedworks.logbook import CommitLog
from feedworks.operators.joins import lookup_join
from feedworks.schemas import TableSpec, validate_identifier
from feedworks.session import run_concurrently
from feedworks.sinks.keyed import choose_bucket_count
from feedworks.sinks.warehouse import Warehouse
from feedworks.workspace import checkpoint

# Number of incremental updates after which an index is rebuilt. A rebuild writes one file per bucket, recomputes the
# bucket count and drops entries for files that are no longer in the table.
MAX_EXTENSIONS = 16

# A data file is identified by its partition directory and file name, which includes the unique ID of the write job.
_FILE_KEY_TEMPLATE = "xxhash64(substring_index({path}, '/', -2))"
_SOURCE_FILE_KEY = _FILE_KEY_TEMPLATE.format(path="_metadata.file_path")


@dataclass(frozen=True)
class _IndexState:
    """The state of one index. ``table`` stores its entries, and ``covered`` lists the fully indexed data files."""

    columns: Sequence[str]
    table: str | None = None
    buckets: int = 0
    extensions: int = 0
    covered: Sequence[int] = ()

    @property
    def spec(self) -> TableSpec:
        columns = {"key_hash": "bigint", "file": "bigint"}
        return TableSpec.declare(
            self.table, columns, bucket_by="key_hash", buckets=self.buckets
        )


class IndexedTable:
    """A warehouse table with secondary indexes, whose definitions are stored alongside the table.

    The driver holds one integer per data file, comparable to the file listing it holds whenever Spark plans a scan.
    Keys and rows stay on the executors.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self.warehouse = warehouse
        self.spec = spec
        self._states = CommitLog(
            warehouse.spark, f"{warehouse.location}/{spec.name}.indexes"
        )

    def indexes(self) -> dict[str, list[str]]:
        """Return a mapping of index names to their columns."""
        return {name: list(index.columns) for name, index in self._state().items()}

    def create_indexes(self, definitions: Mapping[str, Sequence[str]]) -> None:
        """Create indexes from a mapping of names to columns. Existing indexes with the same definition are kept."""
        for name, columns in definitions.items():
            if not columns or not set(columns) <= set(self.spec.columns):
                raise ValueError(
                    f"index {name} needs one or more columns of {self.spec.name}, not {columns!r}"
                )
        requested = {
            validate_identifier(name): list(columns)
            for name, columns in definitions.items()
        }
        with self.warehouse.turn(self.spec):
            existing = self.indexes()
            new = {
                name: _IndexState(columns)
                for name, columns in requested.items()
                if existing.get(name) != columns
            }
            self._bring_up_to_date(self._state() | new)

    def drop_index(self, name: str) -> None:
        """Drop an index if it exists."""
        with self.warehouse.turn():
            self._save(
                {
                    other: index
                    for other, index in self._state().items()
                    if other != validate_identifier(name)
                }
            )

    def append(self, df: DataFrame) -> None:
        """Append rows to the table and update every index."""
        with self.warehouse.turn(self.spec):
            self.warehouse.append(self.spec, df)
            self._bring_up_to_date(self._state())

    def refresh(self) -> None:
        """Index data files that were added outside :meth:`append`, without rescanning already indexed files."""
        if self._state():
            with self.warehouse.turn(self.spec):
                self._bring_up_to_date(self._state())

    def find(self, name: str, *values: Any) -> DataFrame:
        """Return the rows whose indexed columns equal ``values``. Nulls never match."""
        index = self._index(name)
        key = {
            column: self._typed(F.lit(value), column)
            for column, value in zip(index.columns, values, strict=True)
        }
        entries_df = self._entries(index).filter(
            F.col("key_hash") == F.xxhash64(*key.values())
        )
        return self._candidates(index, entries_df).filter(
            reduce(and_, (F.col(column) == key[column] for column in key))
        )

    def lookup(self, name: str, requests_df: DataFrame) -> DataFrame:
        """Return the rows that match any key in ``requests_df``. This is the batch version of :meth:`find`.

        ``requests_df`` can be any size and must contain the indexed columns. Duplicate requests do not add rows, and
        duplicate rows in the table are preserved.
        """
        index = self._index(name)
        key_columns = (
            self._typed(F.col(column), column).alias(column) for column in index.columns
        )
        keys_df = checkpoint(
            requests_df.select(*key_columns).filter(_has_key(index)).distinct()
        )
        hashes_df = keys_df.select(F.xxhash64(*index.columns).alias("key_hash"))
        candidates_df = self._candidates(
            index, self._entries(index).join(hashes_df, "key_hash", "left_semi")
        )
        return lookup_join(candidates_df, keys_df, index.columns, "left_semi").select(
            *candidates_df.columns
        )

    def _state(self) -> dict[str, _IndexState]:
        return {
            name: _IndexState(**fields)
            for name, fields in self._states.latest()[1].get("indexes", {}).items()
        }

    def _index(self, name: str) -> _IndexState:
        state = self._state()
        if validate_identifier(name) not in state:
            raise ValueError(
                f"{self.spec.name} has no index {name!r}; it has {', '.join(state) or 'none'}"
            )
        return state[validate_identifier(name)]

    def _save(self, state: Mapping[str, _IndexState]) -> None:
        """Commit ``state`` and drop the index tables it no longer references from the catalog."""
        previous_state = self._state()
        if state == previous_state:
            return
        if not self._states.offer(
            self._states.count(),
            {"indexes": {name: vars(state[name]) for name in state}},
        ):
            raise RuntimeError(
                f"another run has changed the indexes of {self.spec.name}"
            )
        for table in {index.table for index in previous_state.values()} - {
            index.table for index in state.values()
        }:
            self.warehouse.drop(table)

    def _typed(self, value: Column, column: str) -> Column:
        return value.try_cast(
            next(field.data_type for field in self.spec.fields if field.name == column)
        )

    def _entries(self, index: _IndexState) -> DataFrame:
        """Read the index table, refreshing it first to pick up writes from other processes."""
        self.warehouse.create(index.spec)
        self.warehouse.spark.catalog.refreshTable(self.warehouse.qualified(index.table))
        return self.warehouse.read(index.table)

    def _candidates(self, index: _IndexState, entries_df: DataFrame) -> DataFrame:
        """Read the files listed in ``entries_df`` plus any unindexed files. Spark prunes the rest without opening them."""
        matched_files = {
            row.file for row in entries_df.select("file").distinct().collect()
        }
        return self._rows_in(matched_files | self._files().difference(index.covered))

    def _files(self) -> set[int]:
        paths = zip(filesystem.list_input_files(self.warehouse.read(self.spec.name)))
        keys_df = create_local_df(
            self.warehouse.spark, paths, "path string"
        ).selectExpr(_FILE_KEY_TEMPLATE.format(path="path"))
        return set(keys_df.toArrow().column(0).to_pylist())

    def _rows_in(self, files: Collection[int]) -> DataFrame:
        return self.warehouse.read(self.spec.name).filter(
            isin_integers(_SOURCE_FILE_KEY, files)
        )

    def _bring_up_to_date(self, state: Mapping[str, _IndexState]) -> None:
        files = self._files()
        self._save(
            run_concurrently(
                self.warehouse.spark,
                lambda name, index: self._covering(name, index, files),
                state,
            )
        )

    def _covering(self, name: str, index: _IndexState, files: set[int]) -> _IndexState:
        """Write the missing index entries for the table's current ``files`` and return the updated index state."""
        new_files = files.difference(index.covered)
        if index.table and not new_files:
            return index
        entries_df = self._entries_of(index, new_files)
        if index.table and index.extensions < MAX_EXTENSIONS:
            index = replace(index, extensions=index.extensions + 1)
        else:
            if index.table:
                entries_df = union_by_name(
                    [
                        entries_df,
                        self._entries(index).filter(isin_integers("file", files)),
                    ]
                )
            buckets = choose_bucket_count(self.warehouse.read(self.spec.name).count())
            index = _IndexState(
                index.columns,
                f"{self.spec.name}_{name}_{uuid.uuid4().hex[:8]}",
                buckets,
            )
        self.warehouse.append(
            index.spec, entries_df.repartition(index.buckets, "key_hash")
        )
        return replace(index, covered=sorted(files))

    def _entries_of(self, index: _IndexState, files: Collection[int]) -> DataFrame:
        df = self._rows_in(files).filter(_has_key(index))
        return df.select(
            F.xxhash64(*index.columns).alias("key_hash"),
            F.expr(_SOURCE_FILE_KEY).alias("file"),
        ).distinct()


def _has_key(index: _IndexState) -> Column:
    return reduce(and_, map(F.isnotnull, index.columns))
