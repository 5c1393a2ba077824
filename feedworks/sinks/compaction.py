"""Small-file compaction.

Every load adds files to the partitions it writes to, and streaming loads do so continuously. A partition is rewritten
only when it has more than twice the number of files its size requires, so already compacted partitions are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.schemas import TableSpec
from feedworks.sinks.warehouse import Warehouse

TARGET_FILE_BYTES = 128 * 1024**2


def get_partition_sizes(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Return ``files``, ``bytes`` and ``rows`` per ``partition`` of a partitioned table. Reads no data columns."""
    partition = F.col(spec.partition_by).alias("partition")
    metadata_df = warehouse.read(spec.name).select(
        partition, "_metadata.file_path", "_metadata.file_size"
    )
    agg_exprs = (
        F.count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
        F.sum("count").alias("rows"),
    )
    return (
        metadata_df.groupBy(*metadata_df.columns)
        .count()
        .groupBy("partition")
        .agg(*agg_exprs)
    )


def compact_small_files(
    warehouse: Warehouse,
    spec: TableSpec,
    sort_columns: Sequence[str],
    target_bytes: int = TARGET_FILE_BYTES,
) -> dict[str, int]:
    """Rewrite fragmented partitions into files of about ``target_bytes`` and return their previous file counts.

    All rows are preserved, including duplicates. They are sorted by ``sort_columns`` so that filters on those columns
    can skip most of the new files. The null partition is not compacted. The caller must hold the warehouse write lock
    (:meth:`Warehouse.turn`).
    """
    is_fragmented = F.isnotnull("partition") & (
        F.col("files") > 2 * F.ceil(F.col("bytes") / target_bytes)
    )
    fragmented = get_partition_sizes(warehouse, spec).filter(is_fragmented).collect()
    file_counts = {row.partition: row.files for row in fragmented}
    if file_counts:
        df = warehouse.read(spec.name).filter(
            F.col(spec.partition_by).isin(list(file_counts))
        )
        num_tasks = -(-sum(row.bytes for row in fragmented) // target_bytes)
        keys = [spec.partition_by, *sort_columns]
        # Salt with each row's original file position to spread skewed keys across tasks.
        salted_df = df.selectExpr(
            "*", "xxhash64(_metadata.file_path, _metadata.row_index) as _place"
        )
        warehouse.replace(
            spec,
            salted_df.repartitionByRange(
                num_tasks, *keys, "_place"
            ).sortWithinPartitions(*keys),
        )
    return file_counts
