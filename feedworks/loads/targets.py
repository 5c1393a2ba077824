"""Storage layout of target tables: the declared columns followed by the origin columns, partitioned by quarter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions.dates import UNKNOWN_QUARTER, quarter_partition
from feedworks.loads.checking import ORIGIN_COLUMNS
from feedworks.schemas import TableSpec
from feedworks.sinks.warehouse import Warehouse

QUARANTINE = TableSpec.declare(
    "quarantine",
    {
        "file_id": "bigint",
        "row_no": "bigint",
        "path": "string",
        "file_name": "string",
        "reason": "string",
        "column_name": "string",
        "actual_length": "int",
        "max_length": "int",
        "payload": "binary",
        "feed": "string",
    },
    partition_by="feed",
)


def get_storage_spec(target: TableSpec) -> TableSpec:
    """Return the warehouse table spec for ``target``, including its origin and partition columns."""
    return target.extended(
        {"file_id": "bigint", "row_no": "bigint", "quarter": "string"},
        partition_by="quarter",
    )


def quarter(target: TableSpec) -> Column:
    """Return the expression that computes the quarter partition for rows of ``target``."""
    return (
        quarter_partition(target.month_column)
        if target.month_column
        else F.lit(UNKNOWN_QUARTER)
    )


def append_rows(warehouse: Warehouse, target: TableSpec, df: DataFrame) -> None:
    """Append rows without validation. Origin columns are null for rows that did not come from a load."""
    null_origin_columns = {
        name: F.lit(None).cast("bigint")
        for name in ORIGIN_COLUMNS
        if name not in df.columns
    }
    warehouse.append(
        get_storage_spec(target),
        df.withColumns({**null_origin_columns, "quarter": quarter(target)}),
    )


def list_quarter_partitions(df: DataFrame, target: TableSpec) -> list[str]:
    """Return the sorted quarter partitions that ``df`` covers (at most four per calendar year)."""
    return sorted(df.agg(F.collect_set(quarter(target))).first()[0])
