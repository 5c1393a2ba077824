"""Track which rows of a source table have been loaded or rejected, using a bitmap with one bit per row ID.

The bitmap is stored in the ``loaded_rows`` table as one 64-bit word per row. Dense IDs therefore cost 1/64 of a row
each, sparse IDs at most one row each, and all set operations are bitwise aggregates that run in generated code.

The bitmap acts as a write-ahead log: a run writes its words before its rows, and they are committed by its ledger
entry. The words of a crashed run thus mark exactly the rows that may already be stored, and the target is searched only
for those rows.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.frames import materialize, repartition_small_scan, union_by_name
from feedworks.operators.joins import lookup_join
from feedworks.schemas import TableSpec
from feedworks.sinks.warehouse import Warehouse
from feedworks.workspace import checkpoint

LOADED_ROWS = TableSpec.declare(
    "loaded_rows",
    {"word": "bigint", "bits": "bigint", "run": "timestamp", "file_id": "bigint"},
    partition_by="file_id",
)
# Number of completed runs between compactions of a source's bitmap.
RUNS_PER_MERGE = 32

_WORD_SHIFT = 6
_LAST_BIT = (1 << _WORD_SHIFT) - 1


class NewRows(NamedTuple):
    """Source rows that no completed run has processed, and whether an interrupted run may have written some."""

    rows: DataFrame
    may_be_stored: bool


class LoadedRowTracker:
    """Tracks row IDs that completed runs processed from source table ``file_id``. The caller must hold its claim."""

    def __init__(self, warehouse: Warehouse, file_id: int, ledger_df: DataFrame):
        self._warehouse = warehouse
        self._file_id = file_id
        matches_source = F.col("file_id") == file_id
        runs_df = materialize(
            ledger_df.filter(matches_source).selectExpr(
                "process_datetime as run", "true as is_finished"
            )
        )
        self._finished_runs = 0 if runs_df.isEmpty() else runs_df.count()
        self._words = (
            warehouse.read(LOADED_ROWS.name)
            .filter(matches_source)
            .join(runs_df, "run", "left")
        )

    def missing_from(self, source_df: DataFrame, row_id_col: str) -> NewRows | None:
        """Return the rows not yet loaded, or ``None`` if there are none and this is not the first run.

        Detecting new rows reads only the ID column and shuffles only bitmap words. Full rows are then read from the ID
        range that contains the new ones. A row with a null ID is always treated as new.
        """
        all_rows = NewRows(
            repartition_small_scan(source_df, row_id_col), may_be_stored=True
        )
        if not self._finished_runs:
            return all_rows
        source_bits_df = source_df.select(
            _word(row_id_col), _row_bitmask(row_id_col).alias("present")
        )
        missing_bits_df = checkpoint(
            union_by_name([source_bits_df, self._words])
            .groupBy(F.col("word").alias("_word"))
            .agg(
                F.expr(
                    "bit_or(present) & ~bit_or(if(is_finished, bits, 0L)) as _missing"
                ),
                F.expr("bit_or(bits) as _announced"),
            )
            .filter("_missing != 0 or _word is null")
        )
        min_word, max_word, has_null_id, has_uncommitted_rows = (
            missing_bits_df.selectExpr(
                "min(_word)",
                "max(_word)",
                "bool_or(_word is null)",
                "bool_or(_missing & _announced != 0)",
            ).first()
        )
        if has_null_id:
            return all_rows
        if min_word is None:
            return None
        in_range_df = source_df.filter(
            F.col(row_id_col).between(
                min_word << _WORD_SHIFT, max_word << _WORD_SHIFT | _LAST_BIT
            )
        )
        matched_df = lookup_join(
            repartition_small_scan(in_range_df, row_id_col).withColumn(
                "_word", _word(row_id_col)
            ),
            missing_bits_df,
            ["_word"],
        )
        new_df = matched_df.filter(
            F.col("_missing").bitwiseAND(_row_bitmask(row_id_col)) != 0
        ).drop(*missing_bits_df.columns)
        # If there are no committed words, the completed runs predate bitmap tracking.
        return NewRows(
            new_df,
            may_be_stored=bool(has_uncommitted_rows)
            or self._words.filter("is_finished").isEmpty(),
        )

    def announce(self, validated_df: DataFrame, run_timestamp: datetime) -> None:
        """Record the ``row_no`` values a run is about to load. ``run_timestamp`` must match its later ledger entry."""
        if self._finished_runs and self._finished_runs % RUNS_PER_MERGE == 0:
            committed_by_word = self._words.filter("is_finished").groupBy(
                "file_id", "word"
            )
            merged_df = committed_by_word.agg(
                F.bit_or("bits").alias("bits"), F.max("run").alias("run")
            )
            uncommitted_df = self._words.filter("is_finished is null")
            self._warehouse.replace(
                LOADED_ROWS,
                union_by_name([merged_df, uncommitted_df]).hint("rebalance"),
            )
        bitmap_df = validated_df.groupBy(_word("row_no")).agg(
            F.bit_or(_row_bitmask("row_no")).alias("bits")
        )
        run_columns = {
            "run": F.lit(run_timestamp.isoformat()).cast("timestamp_ntz"),
            "file_id": F.lit(self._file_id),
        }
        self._warehouse.append(LOADED_ROWS, bitmap_df.withColumns(run_columns))


def _word(row_id_col: str) -> Column:
    return F.shiftright(F.col(row_id_col).cast("bigint"), _WORD_SHIFT).alias("word")


def _row_bitmask(row_id_col: str) -> Column:
    return F.expr(f"shiftleft(1L, int(bigint(`{row_id_col}`) & {_LAST_BIT}))")
