"""Joins that handle skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.frames import coalesce_for_sketch, get_shuffle_partitions
from feedworks.functions.numbers import isin_integers

MAX_LOOKUP_BYTES = 32 * 1024**2
HOT_KEY_SHARE = 0.001

_CELL_BYTES = 20
_SALTS_PER_PARTITION = 4
_SKETCH_ITEMS = 10_000


def frequent_items(column: Column | str, min_share: float) -> Column:
    """Aggregate into an array of ``(item, count)`` that includes every value in at least ``min_share`` of the rows.

    Uses one fixed-size sketch per task. The count error is below 0.03% of the row count.
    """
    return F.call_function(
        "approx_top_k", column, F.lit(math.ceil(1 / min_share)), F.lit(_SKETCH_ITEMS)
    )


def build_hot_key_condition(
    rows: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> Column:
    """Build a predicate matching hot keys: those, including null, that would each fill a quarter of a partition.

    Scans ``rows`` once and collects the hashes of at most a thousand keys.
    """
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    min_share = max(
        HOT_KEY_SHARE, 0.25 / (num_partitions or get_shuffle_partitions(rows))
    )
    hashes = coalesce_for_sketch(rows.selectExpr(f"{key_hash} as key_hash"))
    sketch = hashes.agg(
        F.count("*").alias("total"),
        frequent_items("key_hash", min_share).alias("items"),
    )
    hot_keys = sketch.select("total", F.inline("items")).filter(
        f"count >= greatest(total * {min_share}, 2)"
    )
    return isin_integers(key_hash, [row.item for row in hot_keys.collect()])


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salt_by: Sequence[str] = (),
    filter_first: bool = False,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` of any size that has few rows per key, salting the hot keys of ``rows``.

    Rows matching :func:`build_hot_key_condition` are salted with a hash of ``salt_by`` (all columns by default) and the
    input partition ID, which spreads out duplicate rows. Both are stable across task retries. Only the lookup rows for
    hot keys are replicated.

    A lookup that was just grouped by the join keys is reshuffled only if there are hot keys. In that case,
    ``filter_first`` drops its unmatched rows beforehand, at the cost of shuffling the keys of ``rows``.

    Neither side is ever broadcast. Spark estimates exploded rows at about their size before the explode, even after
    a checkpoint, so an automatic broadcast could collect gigabytes that were estimated at a few megabytes.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot keep unmatched lookup rows: {how!r}")
    if rows.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise ValueError(
            "both sides of a salted join need the same key types, or their hashes differ"
        )
    is_hot = build_hot_key_condition(rows, keys)
    num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(rows)
    if filter_first and not rows.filter(is_hot).isEmpty():
        lookup = lookup.join(
            _distinct_keys(rows, keys).hint("shuffle_merge"), list(keys)
        )
    salt = F.pmod(
        F.hash(F.spark_partition_id(), *(salt_by or rows.columns)), F.lit(num_salts)
    )
    salted = rows.withColumn("_salt", F.when(is_hot, salt).otherwise(0))
    replicated = lookup.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted.join(replicated.hint("shuffle_merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_bytes: int = MAX_LOOKUP_BYTES,
) -> DataFrame:
    """Join ``rows`` to a materialized ``lookup``, which is scanned first to estimate its size.

    Uses a broadcast join up to ``max_bytes``, and a salted join above that or if the session disables broadcasts.
    """
    return (broadcast_join if fits_broadcast(lookup, max_bytes) else salted_join)(
        rows, lookup, keys, how
    )


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_LOOKUP_BYTES) -> bool:
    """Return whether broadcasts are enabled and ``df`` fits in ``max_bytes``. Estimating the size scans ``df``."""
    broadcast_enabled = not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return broadcast_enabled and _estimate_size_bytes(df) <= max_bytes


def broadcast_join(
    rows: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast a table that is known to be small and join ``rows`` to it."""
    return rows.join(F.broadcast(small), list(keys), how)


def null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on grouping keys using null-safe equality, so that null keys match each other."""
    renamed = other.withColumnsRenamed({key: f"_group_{key}" for key in keys})
    join_condition = [F.equal_null(key, f"_group_{key}") for key in keys]
    return rows.join(renamed, join_condition, how).drop(
        *(f"_group_{key}" for key in keys)
    )


def _distinct_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate the keys. Unlike ``distinct``, this shares the sort-merge join's sort and needs no hash table."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    return (
        rows.select(*keys, row_number.alias("_place"))
        .filter("_place = 1")
        .drop("_place")
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    """Sum the byte lengths of string, binary and JSON-encoded nested values, plus a generous overhead per cell."""
    var_width_cols = [
        F.col(name)
        for name, data_type in df.dtypes
        if data_type in ("string", "binary")
    ]
    var_width_cols += [
        F.to_json(name) for name, data_type in df.dtypes if data_type.endswith(">")
    ]
    lengths = (F.zeroifnull(F.octet_length(column)) for column in var_width_cols)
    return (
        df.agg(F.sum(sum(lengths, F.lit(_CELL_BYTES * len(df.columns))))).first()[0]
        or 0
    )
