"""Fuzzy matching: find all pairs of keys in a block with an edit distance of at most two.

An equi-join generates candidate pairs, and Levenshtein distance verifies them. In a small block, each key is shuffled
once and compared with all others. In a large one, such as the 1 January births of the largest city, each key emits
hashed signatures, chosen so that keys within two edits share at least one. Joining on these avoids single-task skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.frames import get_shuffle_partitions
from feedworks.functions.text import comparable_name_key
from feedworks.operators.joins import lookup_join
from feedworks.workspace import checkpoint

MAX_EDITS = 2
# A name of 10 to 15 letters has 56 to 121 signatures. Up to this block size, pairwise comparison beats joining on them.
MAX_SMALL_BLOCK = 500

# Deleting two characters gives quadratically many signatures, so longer keys are split into segments instead.
_MAX_DELETION_LENGTH = 48
# A segment is hot when its key count exceeds this fraction of the squared key length. Pairwise comparison would then
# cost more than deletion signatures, so its keys fall back to those.
_HOT_SEGMENT_SHARE = 1 / 16


def find_near_duplicate_subscribers(history_df: DataFrame) -> DataFrame:
    """Find pairs of similar name keys with the same birth date and province, with each key's phone number count."""
    people_df = (
        history_df.filter("dob is not null and province is not null")
        .groupBy("dob", "province", comparable_name_key("fullname").alias("key"))
        .agg(F.count_distinct("phone_number").alias("numbers"))
    )
    pairs_df = find_similar_key_pairs(people_df, ["dob", "province"])
    return pairs_df.select(
        "dob", "province", "key_a", "key_b", "distance", "numbers_a", "numbers_b"
    )


def find_similar_key_pairs(
    df: DataFrame, block_cols: Sequence[str], max_small_block: int = MAX_SMALL_BLOCK
) -> DataFrame:
    """Pair rows in a block whose ``key`` values are one or two edits apart. Rows must be unique by block and key.

    The result has ``block_cols``, ``distance``, and the other columns suffixed ``_a`` (smaller key) and ``_b``. Only
    blocks with more than ``max_small_block`` keys use :func:`with_key_signatures`; this does not affect the result.
    """
    df = checkpoint(df).filter("key is not null")
    large_blocks_df = checkpoint(
        df.groupBy(*block_cols).count().filter(f"count > {max_small_block}")
    )
    small_block_rows_df, large_block_rows_df = (
        lookup_join(df, large_blocks_df, block_cols, how)
        for how in ("left_anti", "left_semi")
    )
    signatures_df = small_block_rows_df.selectExpr("*", "0L as signature").unionByName(
        with_key_signatures(large_block_rows_df, block_cols)
    )
    other_cols = [name for name in df.columns if name not in block_cols]
    left_df, right_df = (
        signatures_df.withColumnsRenamed(
            {name: f"{name}_{side}" for name in other_cols}
        )
        for side in "ab"
    )
    return (
        left_df.join(right_df.hint("shuffle_merge"), ["signature", *block_cols])
        .filter("key_a < key_b")
        .withColumn("distance", F.levenshtein("key_a", "key_b", MAX_EDITS))
        .filter("distance > 0")
        .drop("signature")
        .distinct()
    )


def with_deletion_signatures(df: DataFrame, text_col: str) -> DataFrame:
    """Emit a row per ``signature``: the text with up to two characters deleted. Texts within two edits share one."""
    # A position past the end of the string deletes nothing.
    return (
        df.selectExpr("*", f"explode(sequence(1, length({text_col}) + 1)) as _first")
        .selectExpr(
            "*", f"overlay({text_col} placing '' from _first for 1) as _shorter"
        )
        .selectExpr("*", "explode(sequence(_first, length(_shorter) + 1)) as _second")
        .selectExpr(
            *df.columns, "overlay(_shorter placing '' from _second for 1) as signature"
        )
    )


def with_key_signatures(df: DataFrame, block_cols: Sequence[str]) -> DataFrame:
    """Emit a row per hashed ``signature`` of ``key``. Similar keys in a block share one, with few false positives."""

    def with_hashed_signature(variants_df: DataFrame, *exprs: str) -> DataFrame:
        return variants_df.selectExpr(
            *df.columns, f"xxhash64({', '.join([*block_cols, *exprs])}) as signature"
        )

    # Long keys: two edits leave one third of the shorter key intact. That third is a common prefix, a common suffix,
    # or the middle segment shifted by at most one position. Each key emits these for every possible shorter length.
    segment_starts = "'first', 1, 'middle', _third, 'middle', _third + 1, 'middle', _third + 2, 'last', -_third"
    segments_df = checkpoint(
        df.filter(f"length(key) > {_MAX_DELETION_LENGTH - MAX_EDITS}")
        .selectExpr(
            "*",
            f"explode(sequence(int((length(key) - {MAX_EDITS}) / 3), int(length(key) / 3))) as _third",
        )
        .selectExpr("*", f"stack(5, {segment_starts}) as (_segment, _start)")
        .transform(with_hashed_signature, "_segment", "substring(key, _start, _third)")
    )
    segment_stats_df = segments_df.groupBy("signature").agg(
        F.count("*").alias("keys"), F.max(F.length("key")).alias("longest")
    )
    hot_segments_df = checkpoint(
        segment_stats_df.filter(
            f"keys > {_HOT_SEGMENT_SHARE} * longest * longest"
        ).select("signature")
    )
    deletion_input_df = df.filter(f"length(key) <= {_MAX_DELETION_LENGTH}")
    if not hot_segments_df.isEmpty():
        hot_rows_df = (
            lookup_join(segments_df, hot_segments_df, ["signature"], "left_semi")
            .select(*df.columns)
            .distinct()
        )
        deletion_input_df = deletion_input_df.unionByName(
            hot_rows_df.repartition(get_shuffle_partitions(df), *block_cols, "key")
        )
        segments_df = lookup_join(
            segments_df, hot_segments_df, ["signature"], "left_anti"
        )
    return with_hashed_signature(
        with_deletion_signatures(deletion_input_df, "key"), "signature"
    ).unionByName(segments_df)
