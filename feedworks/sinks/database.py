"""Typed, atomic export to a relational database.

Spark retries a task that is lost after committing its rows, so writing directly to the target could create
duplicates. Instead, tasks write rows with unique IDs to a staging table, and one transaction copies them to the target.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.functions.numbers import finite_or_null
from feedworks.operators.conformance import conform
from feedworks.schemas import TableSpec
from feedworks.sources.database import Database
from feedworks.workspace import materialize_as_parquet

# Maps Spark types to standard SQL types. Strings with a length limit always map to varchar(limit).
STANDARD_TYPES = {
    "string": "clob",
    "date": "date",
    "timestamp_ntz": "timestamp",
    "int": "integer",
    "bigint": "bigint",
    "double": "double precision",
    "boolean": "boolean",
    "binary": "blob",
}


def export_table(
    df: DataFrame,
    spec: TableSpec,
    database: Database,
    mode: str = "append",
    sql_types: Mapping[str, str] = STANDARD_TYPES,
) -> DataFrame:
    """Write ``df`` to the table defined by ``spec`` in ``append`` or ``replace`` mode, and return the rejected rows.

    The table is created with its declared types if needed. NaN and infinite values become null. Rows that fail
    schema validation are not written and are returned with a ``reason`` column.
    """
    if mode not in ("append", "replace"):
        raise ValueError(f"unknown mode: {mode!r}")
    spark = df.sparkSession
    sanitized_df = df.withColumns(
        {name: finite_or_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )
    checked_df = conform(sanitized_df, TableSpec(spec.name, spec.fields))
    checked_df = materialize_as_parquet(
        checked_df.withColumn("staged_row", F.monotonically_increasing_id())
    )
    valid_df = checked_df.filter("reason is null").select("staged_row", *spec.columns)

    types = {
        f.name: f"varchar({f.max_length})" if f.max_length else sql_types[f.data_type]
        for f in spec.fields
    }
    table_exists = spec.name in map(str.lower, database.table_names(spark))
    statements = []
    if table_exists and mode == "replace":
        statements.append(f"drop table {spec.name}")
    if not table_exists or mode == "replace":
        statements.append(_build_create_table_sql(spec, types))

    staging_table = f"staging_{uuid.uuid4().hex[:16]}"
    try:
        database.stage(valid_df, staging_table)
        num_staged = (
            database.read_query(
                spark, f'select count(*) as "n" from {staging_table}', types="n bigint"
            )
            .first()
            .n
        )
        has_duplicates = num_staged != valid_df.count()
        database.execute(
            spark,
            [*statements, _copy_statement(spec, types, staging_table, has_duplicates)],
        )
    finally:
        if staging_table in map(str.lower, database.table_names(spark)):
            database.execute(spark, [f"drop table {staging_table}"])
    return checked_df.filter("reason is not null").drop("staged_row")


def _build_create_table_sql(spec: TableSpec, types: Mapping[str, str]) -> str:
    column_defs = (
        f'"{f.name}" {types[f.name]}' + (" not null" if f.required else "")
        for f in spec.fields
    )
    return f"create table {spec.name} ({', '.join(column_defs)})"


def _copy_statement(
    spec: TableSpec, types: Mapping[str, str], staging_table: str, has_duplicates: bool
) -> str:
    # Strings may have been staged as CLOBs, which the database cannot compare for DISTINCT.
    select_list = ", ".join(
        (
            f'cast("{f.name}" as {types[f.name]}) as "{f.name}"'
            if f.max_length
            else f'"{f.name}"'
        )
        for f in spec.fields
    )
    subquery = f'select {"distinct" if has_duplicates else "all"} "staged_row", {select_list} from {staging_table}'
    column_list = ", ".join(f'"{name}"' for name in spec.columns)
    return f"insert into {spec.name} ({column_list}) select {column_list} from ({subquery}) staged"
