"""Build training shards that preserve the corpus's source mixture, using proportional stratified interleaving.

Rows are shuffled within each source by a seeded hash and numbered. Sorting all rows by fractional rank (row number
divided by source size) spreads each source evenly over a global ordering, which is then split into equal shards. Both
row numberings are range-partitioned, so no source or shard has to pass through a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.operators.joins import salted_join
from feedworks.operators.ranking import with_row_number

_PHASES = 1 << 20


def assign_shards(
    df: DataFrame, num_shards: int, seed: int = 0, stratum_col: str = "source"
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's gapless position within its shard. Both are zero-based.

    Shard sizes differ by at most one row. Each stratum, including null, is distributed proportionally across and
    within shards. The result depends only on the rows and the seed. Rows with a null or duplicate ``doc_id`` each get
    their own slot, ordered by a hash of the whole row. With fewer rows than shards, some shards are empty. All input
    columns are preserved, except that an existing ``shard`` or ``slot`` is overwritten.

    All columns are shuffled through two sorts. For tables that contain document text, use :func:`shard_documents`.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    packed = df.select(
        F.struct("*").alias("row"), F.col(stratum_col).alias("stratum"), "doc_id"
    )
    digest = _digest("row")
    hashed = packed.withColumns(
        {
            "draw": F.xxhash64(F.lit(seed), F.coalesce("doc_id", digest)),
            "digest": digest,
        }
    )
    ranked = with_row_number(
        hashed, ["stratum"], ["draw", "digest"], "rank", size="stratum_rows"
    )
    # Give each stratum its own phase offset; otherwise all single-row strata would land in the middle shard.
    phase = F.pmod(F.xxhash64(F.lit(seed), "stratum"), F.lit(_PHASES)) / _PHASES
    with_fraction = ranked.select(
        "row",
        "stratum",
        ((F.col("rank") - phase) / F.col("stratum_rows")).alias("fraction"),
    )
    interleaved = with_row_number(
        with_fraction, [], ["fraction", "stratum"], "place", size="all_rows"
    )
    shard_sql = f"((place - 1) * {num_shards} div all_rows)"
    slot_sql = (
        f"place - 1 - ({shard_sql} * all_rows + {num_shards - 1}) div {num_shards}"
    )
    return _unpack_sharded_rows(
        interleaved, F.expr(shard_sql).cast("int"), F.expr(slot_sql)
    )


def shard_documents(
    docs: DataFrame, num_shards: int, seed: int = 0, stratum_col: str = "source"
) -> DataFrame:
    """Apply :func:`assign_shards` to wide rows by sorting only ids and strata, then joining the full rows back."""
    packed = docs.select(
        F.struct("*").alias("row"), F.col(stratum_col).alias("stratum"), "doc_id"
    )
    keyed = packed.withColumn("identity", F.unhex(F.sha2(F.to_json("row"), 224)))
    assignments = assign_shards(keyed.drop("row"), num_shards, seed, "stratum")
    joined = salted_join(
        assignments,
        keyed.select("identity", "row").dropDuplicates(["identity"]),
        ["identity"],
    )
    return _unpack_sharded_rows(joined, F.col("shard"), F.col("slot"))


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    stratum_col: str = "source",
) -> None:
    """Write Parquet to a new ``path``, partitioned by ``shard``. A shard's files, sorted by name, are in slot order."""
    sharded = shard_documents(docs, num_shards, seed, stratum_col)
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _digest(struct_col: str) -> Column:
    # Serialize to JSON first: maps cannot be hashed, and a struct hash does not distinguish which field is null.
    return F.xxhash64(F.to_json(struct_col))


def _unpack_sharded_rows(packed: DataFrame, shard: Column, slot: Column) -> DataFrame:
    return packed.select(
        F.col("row").withField("shard", shard).withField("slot", slot).alias("row")
    ).select("row.*")
