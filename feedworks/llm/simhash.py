"""SimHash near-duplicate detection, with candidate pairs from the pigeonring principle (Qin and Xiao, VLDB 2018).

Treat the segments of a fingerprint as a ring. If two fingerprints differ in at most ``d`` bits over ``m`` segments,
there is a starting segment from which every chain of ``l`` consecutive segments has at most ``l * d / m`` differing
bits. With ``m = d + 1`` the starting segment matches exactly, so it serves as the shuffle key, and the bounds on the
longer chains prune a bucket's pairs before their full Hamming distance is computed.

Oversized buckets, caused by a large corpus or a text with very many near-duplicates, are split instead of searched.
Their remaining bits form a new ring, and the same principle is applied until every bucket is within the size limit.
Splitting loses no matches, and each bucket emits only enough edges to connect its components.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.frames import union_by_name
from feedworks.llm.arrays import list_array
from feedworks.llm.frames import (
    Batches,
    document_key,
    map_batches,
    materialize_to_storage,
    iter_text_chunks,
    text_bytes,
    make_text_udf,
    unique_column_name,
)
from feedworks.operators.components import connected_components
from feedworks.operators.joins import lookup_join, salted_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
MAX_BUCKET_SIZE = 2048

_SEED = 42
_ENTRY_SCHEMA = "fingerprint bigint, fixed bigint, value bigint, chain array<bigint>"
_WHITE_SPACE = re.compile(rb"\s")
_MAX_BROADCAST_BYTES = 2 * 1024**2


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each row of ``docs``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A bit of the 64-bit ``fingerprint`` is set if it
    is set in the XXH64 hash of more than half of the text's shingles, counting duplicates. A text with fewer than
    ``shingle_words`` words forms a single shingle; a null text or one without words has fingerprint 0.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest id in the
    connected component. Rows with a null id are matched like any other; ``component_id`` is null if all ids in the
    component are null. ``max_bucket`` limits how many fingerprints are compared in one bucket and does not affect the
    result. Texts are hashed in full, other columns are ignored, and empty input produces no rows.
    """
    clustered = _assign_components(docs, shingle_words, max_distance, max_bucket)
    return clustered.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each component found by :func:`find_near_duplicates`.

    Ties on id are broken by a hash of the text. Among rows with the same id and text, an arbitrary one is kept.
    """
    join_keys = [unique_column_name(docs, "key"), unique_column_name(docs, "digest")]
    clustered = _assign_components(docs, shingle_words, max_distance, max_bucket)
    leaders = (
        clustered.filter("key = leader.key and digest = leader.digest")
        .select("key", "digest")
        .toDF(*join_keys)
    )
    keyed = docs.withColumns(
        dict(zip(join_keys, (document_key(), F.xxhash64("text")), strict=True))
    )
    return (
        keyed.dropDuplicates(join_keys)
        .join(leaders.distinct(), join_keys, "left_semi")
        .drop(*join_keys)
    )


def find_similarity_edges(
    nodes: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges ``a, b`` that span each near-duplicate component of the distinct ``fingerprint`` values."""
    if not 0 <= max_distance < 32 or max_bucket < 2**max_distance:
        raise ValueError(
            "max_distance must be from 0 to 31, and max_bucket at least 2 to that power"
        )
    bucket_cols = ["fixed", "value", "chain"]
    edge_dfs = []
    pending = nodes.select("fingerprint", F.lit(0).cast("bigint").alias("fixed"))
    while True:
        entries = map_batches(
            pending,
            partial(_emit_ring_entries, segments=max_distance + 1),
            _ENTRY_SCHEMA,
        )
        entries = entries.withColumn("bucket", F.xxhash64(*bucket_cols))
        oversized = materialize_to_storage(
            entries.groupBy("bucket")
            .count()
            .filter(F.col("count") > max_bucket)
            .select("bucket")
        )
        is_last_pass = oversized.isEmpty()
        small_bucket_entries = (
            entries
            if is_last_pass
            else lookup_join(entries, oversized, ["bucket"], "left_anti")
        )
        buckets = small_bucket_entries.groupBy(*bucket_cols).agg(
            F.sort_array(F.collect_list("fingerprint")).alias("members")
        )
        find_edges = partial(_link_buckets, max_distance=max_distance)
        edge_dfs.append(
            map_batches(
                buckets.filter(F.size("members") > 1), find_edges, "a bigint, b bigint"
            )
        )
        if is_last_pass:
            return union_by_name(edge_dfs)
        # Deduplicate, since different sequences of splits can fix the same bits.
        remaining = lookup_join(entries, oversized, ["bucket"], "left_semi").select(
            "fingerprint", "fixed"
        )
        pending = materialize_to_storage(remaining.distinct())


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return each row's ``doc_id, key, digest, fingerprint`` and ``leader``, the first row of its component."""
    fingerprint_udf = make_text_udf(
        docs.sparkSession,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "bigint",
    )
    fingerprints = materialize_to_storage(
        docs.select(
            "doc_id",
            document_key().alias("key"),
            F.xxhash64("text").alias("digest"),
            fingerprint_udf(text_bytes()).alias("fingerprint"),
        )
    )
    first_row = F.min(
        F.struct(F.isnull("doc_id").alias("unnamed"), "key", "digest", "doc_id")
    )
    nodes = materialize_to_storage(
        fingerprints.groupBy("fingerprint").agg(first_row.alias("leader"))
    )
    components = connected_components(
        find_similarity_edges(nodes, max_distance, max_bucket), _MAX_BROADCAST_BYTES
    )
    connected_nodes = materialize_to_storage(
        nodes.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint")
    )
    component_leaders = connected_nodes.groupBy("component").agg(
        F.min("leader").alias("linked_leader")
    )
    node_leaders = salted_join(
        connected_nodes.drop("leader"), component_leaders, ["component"]
    ).drop("component")
    leader = F.coalesce("linked_leader", "leader").alias("leader")
    return salted_join(
        fingerprints,
        nodes.join(node_leaders, "fingerprint", "left").select("fingerprint", leader),
        ["fingerprint"],
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    fingerprint_bytes = b"".join(
        _compute_fingerprint(text, shingle_words) for text in texts.to_pylist()
    )
    return pa.array(np.frombuffer(fingerprint_bytes, ">i8").astype(np.int64))


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    shingle_size = min(shingle_words, len(text.split(maxsplit=shingle_words)))
    words, bit_counts, num_shingles = [], np.zeros(64, np.int64), 0
    for chunk in iter_text_chunks(text, _WHITE_SPACE):
        words = words[max(len(words) - shingle_size + 1, 0) :] + chunk.lower().split()
        shifted = (
            itertools.islice(words, offset, None) for offset in range(shingle_size)
        )
        hashes = b"".join(
            map(
                xxhash.xxh64_digest,
                map(b" ".join, zip(*shifted)),
                itertools.repeat(_SEED),
            )
        )
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint32)
        num_shingles += len(bits)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _emit_ring_entries(batches: Batches, segments: int) -> Batches:
    """Split the bits not yet ``fixed`` into a ring of segments, and emit one row per fingerprint and starting segment.

    The starting segment is added to the ``fixed`` mask. ``value`` holds the masked bits, which all members of a bucket
    share, and ``chain`` holds the masks of the following segments.
    """
    bits = 1 << np.arange(64)
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        prev_fixed = batch["fixed"].to_numpy()
        masks, mask_indices = np.unique(prev_fixed, return_inverse=True)
        rings = [
            [
                segment.sum()
                for segment in np.array_split(bits[bits & mask == 0], segments)
            ]
            for mask in masks
        ]
        for start in range(segments):
            rotated = np.roll(rings, -start, axis=1)[mask_indices]
            fixed = prev_fixed | rotated[:, 0]
            chain = list_array(
                rotated[:, 1:].ravel(), np.full(len(fingerprints), segments - 1)
            )
            yield pa.record_batch(
                {
                    "fingerprint": fingerprints,
                    "fixed": fixed,
                    "value": fingerprints & fixed,
                    "chain": chain,
                }
            )


def _link_buckets(batches: Batches, max_distance: int) -> Batches:
    """Run union-find over all buckets in a batch, and emit an edge from each non-root member to its root."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        chains = (
            batch["chain"].flatten().to_numpy().reshape(batch.num_rows, max_distance)
        )
        bucket_sizes = batch["members"].value_lengths().to_numpy()
        parent = np.arange(len(members))
        for a, b in _find_close_pairs(
            members.view(np.uint64), bucket_sizes, chains.view(np.uint64), max_distance
        ):
            while len(a):
                a = _find_roots(parent, a)
                b = _find_roots(parent, b)
                a, b = a[a != b], b[a != b]
                parent[np.maximum(a, b)] = np.minimum(a, b)
        non_roots = (parent != np.arange(len(members))).nonzero()[0]
        yield pa.record_batch(
            {"a": members[non_roots], "b": members[_find_roots(parent, non_roots)]}
        )


def _find_close_pairs(
    members: np.ndarray, bucket_sizes: np.ndarray, chains: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of pairs that satisfy every chain bound and are within Hamming distance ``max_distance``."""
    bucket_ids = np.repeat(np.arange(len(bucket_sizes)), bucket_sizes)
    bucket_ends = np.cumsum(bucket_sizes)[bucket_ids]
    prefix_masks = np.bitwise_or.accumulate(chains, axis=1).T[:-1]
    left_indices = np.arange(len(members))
    for offset in range(1, bucket_sizes.max(initial=0)):
        candidates = left_indices = left_indices[
            left_indices + offset < bucket_ends[left_indices]
        ]
        diff_bits = members[candidates] ^ members[candidates + offset]
        for chain_length, masks in enumerate(prefix_masks, start=2):
            max_chain_distance = chain_length * max_distance // (max_distance + 1)
            is_within_bound = (
                np.bitwise_count(diff_bits & masks[bucket_ids[candidates]])
                <= max_chain_distance
            )
            candidates = candidates[is_within_bound]
            diff_bits = diff_bits[is_within_bound]
        matches = candidates[np.bitwise_count(diff_bits) <= max_distance]
        yield matches, matches + offset


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while (parent[nodes] != nodes).any():
        parent[nodes] = parent[parent[nodes]]
        nodes = parent[nodes]
    return nodes
