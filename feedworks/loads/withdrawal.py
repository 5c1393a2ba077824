"""Delete loaded deliveries from a warehouse.

Rows are matched by origin, so identical rows from other deliveries are preserved. Only partitions that contain
withdrawn rows are rewritten, using a filter that needs no shuffle. The ledger is updated last, so no load rereads the
deliveries before their rows are deleted, and an interrupted withdrawal can be completed by rerunning it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.frames import materialize, union_by_name, broadcast_or_checkpoint
from feedworks.loads.journal import LoadJournal
from feedworks.loads.ledger import LEDGER
from feedworks.loads.targets import QUARANTINE
from feedworks.schemas import TableSpec
from feedworks.session import run_concurrently
from feedworks.sinks.warehouse import Warehouse


def remove_deliveries(
    journal: LoadJournal, targets: Iterable[TableSpec], deliveries_df: DataFrame
) -> None:
    """Delete a batch of ``feed, path`` deliveries from the ``targets``, the quarantine and finally the ledger.

    The caller must hold the warehouse write lock. Raises ``ValueError`` if a path's ledger entry was imported from
    another loader: its rows have no origin, so reloading it would create duplicates.
    """
    warehouse = journal.warehouse
    ledger_df = journal.ledger().withColumn("path", F.col("filedir"))
    entries_df = materialize(
        ledger_df.join(deliveries_df, "path", "left_semi").select(
            "feed", "path", "file_id"
        )
    )
    if imported_entry := entries_df.filter("file_id is null").first():
        raise ValueError(
            f"{imported_entry.path} was loaded by another loader, so its rows cannot be told from others"
        )

    matched_files_df = union_by_name([entries_df, journal.begun()]).join(
        deliveries_df, ["feed", "path"], "left_semi"
    )
    file_ids_df = broadcast_or_checkpoint(matched_files_df.select("file_id").distinct())
    specs_by_name = {spec.name: spec for spec in (*targets, QUARANTINE)}
    deleted_counts = run_concurrently(
        warehouse.spark,
        lambda _, spec: _remove_rows(warehouse, spec, file_ids_df),
        specs_by_name,
    )
    if not entries_df.join(deliveries_df, ["feed", "path"], "left_semi").isEmpty():
        warehouse.replace(
            LEDGER,
            ledger_df.join(deliveries_df, ["feed", "path"], "left_anti").hint(
                "rebalance"
            ),
        )
    journal.log(
        ("INFO", f"Withdrew {row_count} rows from {name}")
        for name, row_count in deleted_counts.items()
        if row_count
    )


def _remove_rows(warehouse: Warehouse, table: TableSpec, file_ids_df: DataFrame) -> int:
    """Delete the given files' rows by rewriting the affected partitions, and return the number of rows deleted."""
    stored_df = warehouse.read(table.name)
    counts_by_partition = dict(
        stored_df.join(file_ids_df, "file_id", "left_semi")
        .groupBy(table.partition_by)
        .count()
        .collect()
    )
    if counts_by_partition:
        affected_df = stored_df.filter(
            F.col(table.partition_by).isin(list(counts_by_partition))
        )
        warehouse.replace(
            table,
            affected_df.join(file_ids_df, "file_id", "left_anti"),
            partitions=counts_by_partition,
        )
    return sum(counts_by_partition.values())
