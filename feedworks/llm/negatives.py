"""Hard negative mining for contrastive training: find vectors of other labels that score close to a true positive.

Negatives that score far below the positive provide little training signal, while those that score as high are often
mislabelled. Each positive therefore defines a score window, bounded by two percentages of its own score, from which
the top-scoring negatives are selected. Both positives and negatives are found by exact search using
:mod:`feedworks.llm.vector_blocks`.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.llm.frames import materialize_to_storage
from feedworks.llm.vector_blocks import BLOCK_ROWS, VectorBlocks

NUM_POSITIVES = 5
NUM_NEGATIVES = 10
WINDOW_PERCENT = (30, 90)

_FULL_SCORE_RANGE = f"array(named_struct('low', {-(2**63)}L, 'high', {2**63 - 1}L))"


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize ``vec_id, label, embedding`` rows to ``vec_id, label, vector`` using ``floor(scale * x)`` per component.

    Rows are dropped if the embedding is null or contains a null or non-finite component.
    """
    is_valid = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.filter(is_valid).select("vec_id", "label", vector.alias("vector"))


def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    num_positives: int = NUM_POSITIVES,
    num_negatives: int = NUM_NEGATIVES,
    window_percent: tuple[int, int] = WINDOW_PERCENT,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return training triplets as ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both inputs need integer ``vec_id`` and ``label`` columns and a ``vector`` array; other columns are ignored.
    Candidates are ranked by descending inner product with the anchor, with ties broken by ascending id. An anchor's
    positives are its top ``num_positives`` candidates with the same label. For each positive, the negatives are the
    top ``num_negatives`` candidates with a different label whose score is within ``window_percent`` of the positive's
    score (inclusive), with ``rank`` starting at 1. A positive with an empty window, such as one with a score below
    zero, produces no rows.

    Rows containing nulls are dropped, exact duplicates are counted once, and an anchor never matches its own id.
    Distinct rows that share an id are treated as separate anchors or candidates. Shorter vectors are zero-padded, and
    scores are clamped to the 64-bit range. If either input is empty, the result is empty. The result does not depend
    on ``block_rows``.
    """
    min_percent, max_percent = window_percent
    if (
        min(num_positives, num_negatives, block_rows) < 1
        or not 0 <= min_percent <= max_percent <= 100
    ):
        raise ValueError(
            "counts must be at least 1, and a window must lie between 0 and 100 percent"
        )
    blocks = VectorBlocks.write(
        materialize_to_storage(_drop_incomplete_rows(candidates)), block_rows
    )
    anchors = materialize_to_storage(
        _drop_incomplete_rows(anchors)
        .distinct()
        .withColumn("anchor_key", F.monotonically_increasing_id())
    )

    positives_df = blocks.best_in_windows(
        anchors.withColumn("windows", F.expr(_FULL_SCORE_RANGE)),
        num_positives,
        same_label=True,
    )
    positives_by_anchor_df = positives_df.groupBy("anchor_key").agg(
        F.collect_list(F.struct("found_id", "score")).alias("positives")
    )
    low_expr, high_expr = (
        f"cast(positive.score as decimal(20)) * {percent} / 100"
        for percent in window_percent
    )
    window_expr = f"named_struct('low', bigint(ceil({low_expr})), 'high', bigint(floor({high_expr})))"
    with_positives_df = materialize_to_storage(
        anchors.join(positives_by_anchor_df, "anchor_key")
    )
    with_windows_df = with_positives_df.withColumn(
        "windows", F.expr(f"transform(positives, positive -> {window_expr})")
    )

    negatives_df = blocks.best_in_windows(
        with_windows_df, num_negatives, same_label=False
    )
    return negatives_df.join(
        with_positives_df.select("anchor_key", "vec_id", "positives"), "anchor_key"
    ).selectExpr(
        "vec_id as anchor_id",
        "positives[int(window)].found_id as positive_id",
        "rank",
        "found_id as negative_id",
        "positives[int(window)].score as positive_score",
        "score as negative_score",
    )


def _drop_incomplete_rows(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr(
        "bigint(vec_id) vec_id",
        "bigint(label) label",
        "cast(vector as array<bigint>) vector",
    )
    return typed_df.dropna().filter(F.forall("vector", F.isnotnull))
