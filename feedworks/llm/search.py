"""Exact top-k inner product search with term-at-a-time scoring.

Each task splits its candidates into shards of bounded size and builds an inverted index once per shard. All queries are
then streamed from shared storage in blocks and scored against the index. For each query, the weighted postings of its
terms are scatter-added into a dense score array, and a partial sort selects the top k. Spark merges the results of all
shards, starting within each task. Every vector is therefore shuffled once, regardless of the number of queries.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.frames import get_shuffle_partitions
from feedworks.llm.arrays import lengths_to_offsets, find_runs
from feedworks.llm.frames import Batches, SideTable, map_batches

SHARD_ROWS = 8192
BLOCK_ROWS = 4096

_RESULT_COLUMNS = ("query_id", "query_hash", "vec_id", "score")

Postings = dict[int, tuple[np.ndarray, np.ndarray]]


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize ``vec_id, embedding`` to sparse ``vec_id, terms`` rows: each non-zero ``floor(scale * x)`` by index.

    Vectors that are null or contain a null or non-finite component are dropped. Vectors may differ in length; missing
    components are treated as zero.
    """
    is_valid = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    terms = F.transform(
        "embedding",
        lambda x, index: F.struct(
            index.alias("term"), F.floor(x.cast("double") * scale).alias("weight")
        ),
    )
    return embeddings.filter(is_valid).select(
        "vec_id", F.filter(terms, lambda t: t.weight != 0).alias("terms")
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` candidates, or all if there are fewer, as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``terms``, an array of integer ``term, weight`` structs; other columns are ignored.
    The score is the inner product, which is exact as long as it fits in 64 bits. Candidates that share no term with the
    query score 0 and are still ranked. Ties are broken by the smaller id, and a query never matches its own id.

    Rows with a null id or null terms are dropped, and duplicate rows count once. Different vectors with the same id are
    treated as separate candidates or queries. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = (
        df.select("vec_id", "terms").dropna() for df in (queries, candidates)
    )
    query_blocks = SideTable.write(
        _deduplicate_vectors(queries, block_rows).withColumn(
            "row_hash", F.xxhash64("*")
        ),
        block_rows,
    )

    def search_partition(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), shard_rows):
                shard = batch.slice(start, shard_rows).sort_by("vec_id")
                postings = _build_inverted_index(shard)
                yield from (
                    _search_block(block, postings, shard["vec_id"].to_numpy(), k)
                    for block in query_blocks.batches()
                )

    schema = ", ".join(f"{name} bigint" for name in _RESULT_COLUMNS)
    shard_results = map_batches(
        _deduplicate_vectors(candidates, shard_rows), search_partition, schema
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id", "query_hash").orderBy(F.desc("score"), "vec_id")
    )
    return (
        shard_results.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _deduplicate_vectors(vectors: DataFrame, rows_per_task: int) -> DataFrame:
    """Deduplicate rows in a single shuffle, using no more partitions than the row count requires."""
    num_partitions = min(
        vectors.count() // rows_per_task + 1, get_shuffle_partitions(vectors)
    )
    return vectors.repartition(num_partitions, *vectors.columns).distinct()


def _entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the number of entries per row, and the flattened terms and weights."""
    term_lists = batch["terms"]
    terms, weights = (
        field.fill_null(0).to_numpy().astype(np.int64)
        for field in term_lists.flatten().flatten()
    )
    return term_lists.value_lengths().to_numpy(), terms, weights


def _build_inverted_index(shard: pa.RecordBatch) -> Postings:
    """Map each term to the indices of the rows that contain it and their weights."""
    sizes, terms, weights = _entries(shard)
    order = np.argsort(terms, kind="stable")
    terms, rows, weights = (
        terms[order],
        np.repeat(np.arange(len(shard)), sizes)[order],
        weights[order],
    )
    spans = (
        slice(start, start + length)
        for start, length in zip(*find_runs(terms), strict=True)
    )
    return {int(terms[span.start]): (rows[span], weights[span]) for span in spans}


def _search_block(
    block: pa.RecordBatch, postings: Postings, candidate_ids: np.ndarray, k: int
) -> pa.RecordBatch:
    sizes, terms, weights = _entries(block)
    offsets = lengths_to_offsets(sizes)
    results = []
    for query_index, (query_id, query_hash) in enumerate(
        zip(block["vec_id"].to_numpy(), block["row_hash"].to_numpy())
    ):
        query_slice = slice(offsets[query_index], offsets[query_index + 1])
        scores = np.zeros(len(candidate_ids), np.int64)
        for term, weight in zip(
            terms[query_slice].tolist(), weights[query_slice].tolist(), strict=True
        ):
            if term in postings:
                rows, row_weights = postings[term]
                np.add.at(scores, rows, row_weights * weight)
        eligible_rows = (candidate_ids != query_id).nonzero()[0]
        results += [
            (query_id, query_hash, candidate_ids[row], scores[row])
            for row in eligible_rows[_top_k_indices(scores[eligible_rows], k)]
        ]
    return pa.record_batch(
        list(np.array(results, np.int64).reshape(-1, len(_RESULT_COLUMNS)).T),
        _RESULT_COLUMNS,
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, unordered. Ties are broken by the lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    return np.concatenate(
        [(scores > threshold).nonzero()[0], (scores == threshold).nonzero()[0]]
    )[:k]
