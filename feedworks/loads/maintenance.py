"""Idempotent jobs that rewrite stored tables: merges, compaction and key rotation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.frames import broadcast_or_checkpoint
from feedworks.functions.tokens import Cipher
from feedworks.loads.checking import ORIGIN_COLUMNS
from feedworks.loads.targets import quarter, list_quarter_partitions, get_storage_spec
from feedworks.operators.joins import lookup_join
from feedworks.operators.registrations import PRECEDENCE_COLUMNS
from feedworks.schemas import BILLS, SUBSCRIBERS, TableSpec
from feedworks.sinks.warehouse import Warehouse
from feedworks.workspace import checkpoint

BILL_KEY = ("carrier", "issue_month", "phone_number")

# Deltas are compacted into the base table once they exceed this fraction of its row count, which bounds write
# amplification by a constant factor. Below that, the delta table alone is compacted when it has too many files.
MAX_DELTA_SHARE = 0.5
MAX_DELTA_FILES_PER_BUCKET = 32


def build_current_table_spec(
    buckets: int, extra_columns: Mapping[str, str] | None = None
) -> TableSpec:
    """Build the spec of the table with one registration per phone number, plus any ``extra_columns``."""
    fields_by_name = {field.name: field for field in SUBSCRIBERS.fields}
    selected_fields = tuple(
        fields_by_name[name] for name in ("phone_number", *PRECEDENCE_COLUMNS)
    )
    return TableSpec(
        "current_subscribers",
        selected_fields,
        bucket_by="phone_number",
        buckets=buckets,
    ).extended(extra_columns or {})


def upsert_greatest(
    warehouse: Warehouse, table: TableSpec, updates_df: DataFrame
) -> None:
    """Upsert ``updates_df`` (one row per bucket key), keeping each key's greatest row, compared in column order.

    The table is merge-on-read: updates are appended to ``<table>_deltas``, and ``<table>`` is a view that merges them
    with ``<table>_base`` bucket by bucket into one row per key. Upserts are order-independent and idempotent, so they
    can be retried after a failure at any step.
    """
    base_spec, deltas_spec = create_merge_tables(warehouse, table)
    warehouse.append(
        deltas_spec, updates_df.repartition(table.buckets, *table.bucket_columns)
    )
    deltas_df = warehouse.read(deltas_spec.name)
    if deltas_df.count() > MAX_DELTA_SHARE * warehouse.read(base_spec.name).count():
        compact_deltas(warehouse, table)
    elif len(deltas_df.inputFiles()) > MAX_DELTA_FILES_PER_BUCKET * table.buckets:
        warehouse.replace(
            deltas_spec,
            warehouse.spark.sql(_build_greatest_rows_query(warehouse, deltas_spec)),
        )


def compact_deltas(warehouse: Warehouse, table: TableSpec) -> None:
    """Compact the deltas of :func:`upsert_greatest` into the base table. The view returns the same rows throughout."""
    base_spec, deltas_spec = create_merge_tables(warehouse, table)
    warehouse.replace(base_spec, warehouse.read(table.name))
    warehouse.replace(deltas_spec, warehouse.read(deltas_spec.name).limit(0))


def create_merge_tables(warehouse: Warehouse, table: TableSpec) -> list[TableSpec]:
    """Create the tables and view used by :func:`upsert_greatest` if missing, and return the base and delta specs."""
    specs = [
        replace(table, name=f"{table.name}_{suffix}") for suffix in ("base", "deltas")
    ]
    for spec in specs:
        warehouse.create(spec)
    warehouse.create_view(table.name, _build_greatest_rows_query(warehouse, *specs))
    return specs


def _build_greatest_rows_query(warehouse: Warehouse, *specs: TableSpec) -> str:
    """Build a query for the greatest row per key across tables with the same schema and bucketing.

    The tables are joined because Spark 4.1 aggregates a union of bucketed scans without co-locating matching buckets.
    """
    key_sql = ", ".join(specs[0].bucket_columns)
    struct_sql = f"struct({', '.join(name for name in specs[0].columns if name not in specs[0].bucket_columns)})"
    first_query, *other_queries = (
        f"(select {key_sql}, max({struct_sql}) as {spec.name} from {warehouse.qualified(spec.name)} group by {key_sql})"
        for spec in specs
    )
    join_sql = first_query + "".join(
        f" full join {query} using ({key_sql})" for query in other_queries
    )
    greatest_sql = f"greatest(null, {', '.join(spec.name for spec in specs)})"
    return f"select {key_sql}, best.* from (select {key_sql}, {greatest_sql} as best from {join_sql})"


def merge_corrections(
    warehouse: Warehouse,
    corrections_df: DataFrame,
    files_df: DataFrame,
    target: TableSpec = BILLS,
) -> None:
    """Merge corrections, keeping only the latest delivery's rows for each carrier, month and phone number.

    ``corrections_df`` holds loaded rows with their origin columns, and ``files_df`` maps each ``file_id`` to its
    ``path`` and ``landed_at``. Stored rows are ranked by their own source delivery, so a late-arriving stale file cannot
    overwrite newer data. Only the affected quarter partitions are read and rewritten.
    """
    storage_spec = get_storage_spec(target)
    quarters = list_quarter_partitions(corrections_df, target)
    warehouse.create(storage_spec)
    stored_df = warehouse.read(target.name).filter(F.col("quarter").isin(quarters))
    incoming_file_ids_df = broadcast_or_checkpoint(
        corrections_df.select("file_id").distinct()
    )
    file_metadata_df = broadcast_or_checkpoint(
        files_df.select("file_id", "landed_at", "path")
    )
    candidates_df = (
        stored_df.join(incoming_file_ids_df, "file_id", "left_anti")
        .selectExpr(*target.columns, *ORIGIN_COLUMNS, "false as is_new")
        .unionByName(
            corrections_df.selectExpr(
                *target.columns, *ORIGIN_COLUMNS, "true as is_new"
            )
        )
        .join(file_metadata_df, "file_id", "left")
    )
    # Most keys come from a single source. Only conflicting keys need resolving, so the lookup table is often small.
    latest_paths_df = checkpoint(
        candidates_df.groupBy(*BILL_KEY)
        .agg(
            F.expr("max(struct(landed_at, path)).path as winner"),
            F.expr(
                "bool_or(is_new) and (bool_or(path is null) or min(file_id) != max(file_id)) as is_contested"
            ),
        )
        .filter("is_contested")
    )
    merged_df = lookup_join(candidates_df, latest_paths_df, BILL_KEY, "left").filter(
        "winner is null or winner = path"
    )
    warehouse.replace(
        storage_spec, merged_df.withColumn("quarter", quarter(target)), quarters
    )


def write_compacted(warehouse: Warehouse, target: TableSpec, df: DataFrame) -> None:
    """Deduplicate ``df`` and overwrite the quarters of ``target`` it covers, keeping each row's first origin, if any."""
    if set(ORIGIN_COLUMNS) <= set(df.columns):
        deduplicated_df = (
            df.groupBy(*target.columns)
            .agg(F.min(F.struct(*ORIGIN_COLUMNS)).alias("origin"))
            .select("*", "origin.*")
        )
    else:
        deduplicated_df = (
            df.selectExpr(*target.columns)
            .distinct()
            .withColumns(dict.fromkeys(ORIGIN_COLUMNS, F.expr("bigint(null)")))
        )
    warehouse.replace(
        get_storage_spec(target), deduplicated_df.withColumn("quarter", quarter(target))
    )


def rotate_key(
    warehouse: Warehouse,
    table: TableSpec,
    df: DataFrame,
    columns: Sequence[str],
    old_cipher: Cipher,
    new_cipher: Cipher,
) -> None:
    """Write ``df`` to ``table`` with the tokens in ``columns`` re-encrypted from ``old_cipher`` to ``new_cipher``.

    Rows with a token that the old key cannot decrypt are written unchanged to ``<table>_unreadable``. Decryption and
    encryption happen in a single expression, so identifiers are never written or shuffled in plaintext.
    """
    reencrypted_df = checkpoint(
        df.withColumns(
            {
                f"_new_{name}": new_cipher.tokenize(old_cipher.reveal(name))
                for name in columns
            }
        )
    )
    unreadable_columns = (
        F.when(F.isnotnull(name) & F.isnull(f"_new_{name}"), name) for name in columns
    )
    flagged_df = reencrypted_df.withColumns(
        {
            "reason": F.lit("unreadable_token"),
            "column_name": F.coalesce(*unreadable_columns),
        }
    )
    rejects_spec = replace(table, name=f"{table.name}_unreadable").extended(
        {"reason": "string", "column_name": "string"}
    )
    warehouse.replace(
        rejects_spec, flagged_df.filter("column_name is not null").hint("rebalance")
    )
    rotated_df = flagged_df.filter("column_name is null").withColumns(
        {name: F.col(f"_new_{name}") for name in columns}
    )
    warehouse.replace(table, rotated_df)
