"""Filter rows by many, possibly overlapping, row number ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.operators.joins import lookup_join
from feedworks.operators.ranking import with_previous_max
from feedworks.workspace import checkpoint

_FINEST_BLOCK_BITS = 8
_BITS_PER_LEVEL = 12


def make_ranges_disjoint(ranges_df: DataFrame, key: str) -> DataFrame:
    """Trim inclusive ``row_from, row_to`` ranges so that they cover the same rows of each key without overlap."""
    longest_df = (
        ranges_df.filter("row_from <= row_to")
        .groupBy(key, "row_from")
        .agg(F.max("row_to").alias("row_to"))
    )
    return (
        with_previous_max(longest_df, [key], ["row_from"], F.col("row_to"))
        .select(
            key,
            F.expr("greatest(row_from, previous_max + 1)").alias("row_from"),
            "row_to",
        )
        .filter("row_from <= row_to")
    )


class RowRanges:
    """Inclusive ``row_from, row_to`` ranges per ``key``, binned for a range join.

    Joining on the key alone would compare each line of a large file with all its ranges in one task, so the join
    key includes a block of row numbers. Each range uses the smallest block size at which it spans at most a few
    thousand blocks, so that each block overlaps few ranges and even very long ranges stay cheap.
    """

    def __init__(self, ranges_df: DataFrame, key: str):
        level = f"int(log2(greatest(shiftright(row_to - row_from, {_FINEST_BLOCK_BITS}), 1)) / {_BITS_PER_LEVEL})"
        block_bits = F.expr(f"{_FINEST_BLOCK_BITS} + {_BITS_PER_LEVEL} * {level}")
        block_ids = F.expr(
            "sequence(shiftright(row_from, _bits), shiftright(row_to, _bits))"
        )
        blocks_df = (
            make_ranges_disjoint(ranges_df, key)
            .withColumn("_bits", block_bits)
            .withColumn("_block", F.explode(block_ids))
        )
        self._key = key
        self._pieces = checkpoint(blocks_df)
        self._block_sizes = self._pieces.agg(F.collect_set("_bits")).first()[0]

    def keys(self) -> DataFrame:
        """Return the distinct keys that have at least one range."""
        return self._pieces.select(self._key).distinct()

    def select(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``row_no`` falls in a range for their key, without introducing duplicates."""
        block_sizes = F.lit(self._block_sizes).cast("array<int>")
        binned_df = df.withColumn("_bits", F.explode(block_sizes)).withColumn(
            "_block", F.expr("shiftright(row_no, _bits)")
        )
        joined_df = lookup_join(binned_df, self._pieces, [self._key, "_bits", "_block"])
        return joined_df.filter("row_no between row_from and row_to").selectExpr(
            *df.columns
        )
