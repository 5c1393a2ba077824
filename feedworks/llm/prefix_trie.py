"""Build a prefix trie of conversations to measure how much prefix sharing saves in training or caching.

The trie is built bottom-up by repeated truncation. Starting at the maximum depth, the conversations that end at each
depth are merged with the nodes propagated from the level below. Each node then drops its last turn, and equal prefixes
are grouped into the nodes of the next level. A node's statistics are complete as soon as its level is built.

Shuffling once per depth would take hundreds of jobs. Instead, the conversations are sorted by their turns once, which
makes every subtree a contiguous range of rows, and each task reduces its own range across all depths. Only nodes on the
paths of a task's first and last row can have conversations in other partitions. These open nodes are carried over to
another round, which merges the open nodes of many adjacent tasks. No task has to collect all the conversations or
children of a node, however many it has.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedworks.frames import get_shuffle_partitions, union_by_name
from feedworks.llm.frames import (
    Batches,
    make_batch_udf,
    map_batches,
    materialize_to_storage,
)
from feedworks.operators.joins import lookup_join

# Number of tasks whose open nodes (two paths per task) are merged by a single task in the next round.
FAN_IN = 256

_KEY_BYTES = 16
_ROOT_KEY = bytes(_KEY_BYTES)
_DIGEST_SQL = f"""substring(
    unhex(sha2(concat_ws(':', length(content.role), content.role, content.text), 256)), 1, {_KEY_BYTES}
) as digest"""
_STAT_COLUMNS = ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
_REDUCED_NODE_SCHEMA = (
    f"keys binary, sizes array<bigint>, depth bigint, {', '.join(f'{name} bigint' for name in _STAT_COLUMNS)}, "
    "has_survived boolean, parent_conv_id bigint, place bigint"
)


def build_turn_sequences(turns: DataFrame) -> DataFrame:
    """Aggregate ``conv_id, turn, role, text`` rows into one row per conversation: ``conv_id`` and ordered ``turns``.

    Each turn holds a ``digest`` of its role and full text, and its ``size`` in code points. A null role or text is
    treated as empty. Turns are ordered by ``turn``, nulls first, with ties broken by role and text; duplicate rows
    count as separate turns. Only tied turns carry their text into the aggregation; the others take 24 bytes each. Rows
    with a null ``conv_id`` are dropped, and other columns are ignored.
    """
    turn_key = ["conv_id", "is_numbered", "turn"]
    normalized = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint"),
        F.isnotnull("turn").alias("is_numbered"),
        F.zeroifnull("turn").alias("turn"),
        _content_struct(),
    )
    ties = materialize_to_storage(
        normalized.groupBy(*turn_key).count().where("count > 1")
    )
    turn_sql = f"""struct(
        is_numbered, turn, if(count > 1, content, null) as tie_breaker,
        struct({_DIGEST_SQL}, bigint(length(content.text)) as size) as reduced
    )"""
    hashed_turns = lookup_join(normalized, ties, turn_key, "left").selectExpr(
        "conv_id", f"{turn_sql} as turn"
    )
    return hashed_turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("turn")).reduced.alias("turns")
    )


@dataclass(frozen=True)
class Trie:
    """The DataFrames that make up a trie. Each distinct prefix of turns is a ``node``, identified by a 128-bit key.

    ``ends`` maps each ``conv_id`` to the ``node`` at which the conversation ends. ``nodes`` has, per ``node``:

    - ``depth``, its number of turns; ``parent`` and ``parent_conv_id``, both null for the root;
    - ``n_convs``, the number of conversations with this prefix, and ``conv_id``, their minimum id;
    - ``n_children``, and ``n_leaves``, the number of leaves in its subtree;
    - ``saved_tokens``, the sum over its subtree of each node's last turn size times ``n_convs - 1``.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(conversations: DataFrame, fan_in: int = FAN_IN) -> Trie:
    """Build the prefix trie from the output of :func:`build_turn_sequences`.

    A conversation with null or empty turns ends at the root. Rows with a null id are dropped; every other row counts,
    including duplicates. Empty input produces no nodes, not even a root. The result does not depend on ``fan_in``.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    path_keys_udf = make_batch_udf(
        conversations.sparkSession, _compute_path_keys, "binary"
    )
    paths = materialize_to_storage(
        conversations.where("conv_id is not null").select(
            path_keys_udf("turns.digest").alias("keys"),
            F.expr("coalesce(cast(turns.size as array<bigint>), array()) as sizes"),
            F.expr("bigint(coalesce(array_size(turns), 0)) as depth"),
            F.col("conv_id").cast("bigint"),
        )
    )
    node_key = F.expr(
        f"if(depth = 0, X'{_ROOT_KEY.hex()}', substring(keys, -{_KEY_BYTES})) as node"
    )

    num_tasks = get_shuffle_partitions(paths)
    round_outputs = []
    sorted_df = (
        paths.repartitionByRange("keys", "conv_id")
        .sortWithinPartitions("keys")
        .withColumn("n_convs", F.lit(1))
    )
    while True:
        reduce_fn = partial(
            _reduce_partition,
            is_last=num_tasks == 1,
            schema=to_arrow_schema(StructType.fromDDL(_REDUCED_NODE_SCHEMA)),
        )
        round_outputs.append(
            materialize_to_storage(
                map_batches(sorted_df, reduce_fn, _REDUCED_NODE_SCHEMA).withColumn(
                    "task", F.spark_partition_id()
                )
            )
        )
        if num_tasks == 1:
            break
        num_tasks = -(-num_tasks // fan_in)
        open_nodes = (
            round_outputs[-1]
            .where("place is not null")
            .repartitionById(num_tasks, F.expr(f"int(task div {fan_in})"))
        )
        sorted_df = open_nodes.sortWithinPartitions("task", "place").drop(
            "place", "parent_conv_id"
        )

    parent_sql = f"case when depth = 1 then X'{_ROOT_KEY.hex()}' when depth > 1 then substring(keys, 1, {_KEY_BYTES}) end"
    finalized = (
        union_by_name(round_outputs)
        .where("place is null")
        .select("*", node_key, F.expr(parent_sql).alias("parent"))
    )
    # Backfill parent_conv_id: a node finalized while its parent was still open lacks the parent's minimum conv_id.
    late_parents = finalized.where("has_survived").selectExpr(
        "node as parent", "conv_id as late_conv_id"
    )
    nodes = lookup_join(
        finalized.drop("keys", "sizes"), late_parents, ["parent"], "left"
    ).select(
        "node",
        "parent",
        "depth",
        F.coalesce("parent_conv_id", "late_conv_id").alias("parent_conv_id"),
        *_STAT_COLUMNS,
    )
    return Trie(nodes, paths.select("conv_id", node_key))


def with_last_turn(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the ``role`` and full ``text`` of each node's last turn, for any subset of the trie built from ``turns``.

    This shows the prompts behind the statistics; following a node's ancestors reconstructs its full prefix. The values
    come from the node's minimum ``conv_id``, so no other conversation's text is shuffled when ``nodes`` is small. A
    null role or text is treated as empty, and the root gets nulls. Existing ``role`` and ``text`` columns are replaced,
    and other columns of ``nodes`` pass through.
    """
    turn_rows = turns.selectExpr("bigint(conv_id) as conv_id", "turn", "role", "text")
    matched_turns = materialize_to_storage(
        lookup_join(
            turn_rows,
            materialize_to_storage(nodes.select("conv_id").distinct()),
            ["conv_id"],
            "left_semi",
        )
    )
    positions = build_turn_sequences(matched_turns).selectExpr(
        "conv_id", "posexplode(turns.digest) as (place, digest)"
    )
    contents = (
        matched_turns.select("conv_id", _content_struct())
        .selectExpr("*", _DIGEST_SQL)
        .dropDuplicates(["conv_id", "digest"])
    )
    turns_by_depth = positions.join(contents, ["conv_id", "digest"]).selectExpr(
        "conv_id", "place + 1L as depth", "content.*"
    )
    return nodes.drop("role", "text").join(turns_by_depth, ["conv_id", "depth"], "left")


def _content_struct() -> Column:
    return F.struct(
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    ).alias("content")


def _compute_path_keys(digests: pa.Array) -> pa.Array:
    """Return each conversation's non-root node keys, concatenated. A key hashes the parent key and a turn digest."""

    def compute_child_key(parent_key: bytes, turn_digest: bytes) -> bytes:
        return hashlib.blake2b(
            parent_key + turn_digest, digest_size=_KEY_BYTES
        ).digest()

    paths = (
        b"".join(accumulate(turn_digests or [], compute_child_key, initial=_ROOT_KEY))
        for turn_digests in digests.to_pylist()
    )
    return pa.array((path[_KEY_BYTES:] for path in paths), pa.binary())


@dataclass(slots=True)
class _Node:
    """A trie node with the partial statistics of the conversations merged into it so far.

    ``keys`` and ``sizes`` describe the last turns of a path; ``stripped`` counts those truncated to reach this node.
    """

    keys: bytes
    sizes: list[int]
    depth: int
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    has_survived: bool = False
    stripped: int = 0
    is_open: bool = False
    parent: _Node | None = None

    @property
    def key(self) -> bytes:
        return self.tail(1)[0] if self.depth else _ROOT_KEY

    def tail(self, num_turns: int) -> tuple[bytes, list[int]]:
        end = len(self.sizes) - self.stripped
        start = max(end - num_turns, 0)
        return self.keys[start * _KEY_BYTES : end * _KEY_BYTES], self.sizes[start:end]

    def absorb(self, other: _Node) -> None:
        """Merge in another partial aggregate of the same node."""
        if self.conv_id is None or (
            other.conv_id is not None and other.conv_id < self.conv_id
        ):
            self.conv_id = other.conv_id
        self.n_convs += other.n_convs
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved_tokens += other.saved_tokens
        self.has_survived |= other.has_survived
        self.is_open |= other.is_open

    def finish(self) -> None:
        self.n_leaves = max(self.n_leaves, 1)
        self.saved_tokens += (self.n_convs - 1) * sum(self.tail(1)[1])

    def truncated(self) -> _Node:
        """Return this node's contribution to its parent. An open node propagates its open flag but no statistics."""
        parent = _Node(
            self.keys,
            self.sizes,
            self.depth - 1,
            stripped=self.stripped + 1,
            is_open=self.is_open,
        )
        if not self.is_open:
            parent.conv_id, parent.n_convs, parent.n_children = (
                self.conv_id,
                self.n_convs,
                1,
            )
            parent.n_leaves, parent.saved_tokens = self.n_leaves, self.saved_tokens
        return parent

    def row(self, position: int | None) -> tuple:
        """Serialize the node. Its key and its parent's suffice, as an open node's ancestors are carried over too."""
        parent_conv_id = (
            None if self.parent is None or self.parent.is_open else self.parent.conv_id
        )
        stats = (
            self.conv_id,
            self.n_convs,
            self.n_children,
            self.n_leaves,
            self.saved_tokens,
        )
        return (
            *self.tail(2),
            self.depth,
            *stats,
            self.has_survived,
            parent_conv_id,
            position,
        )


def _reduce_partition(batches: Batches, is_last: bool, schema: pa.Schema) -> Batches:
    """Reduce a partition one segment at a time: a batch of conversations, or the open nodes of one upstream ``task``.

    Finalized nodes are yielded first, followed by the remaining open nodes, numbered by ``place``.
    """

    def to_batches(rows: Iterable[tuple]) -> Batches:
        if columns := list(zip(*rows)):
            yield pa.record_batch(columns, schema)

    open_nodes = []
    keyed_rows = (
        (row.pop("task", batch_index), row)
        for batch_index, batch in enumerate(batches)
        for row in batch.to_pylist()
    )
    for _, segment in groupby(keyed_rows, itemgetter(0)):
        finalized, open_nodes = _reduce_segment(
            [*open_nodes, *(_Node(**row) for _, row in segment)], has_neighbours=True
        )
        yield from to_batches(node.row(None) for node in finalized)
    if is_last and open_nodes:
        finalized, open_nodes = _reduce_segment(open_nodes, has_neighbours=False)
        yield from to_batches(node.row(None) for node in finalized)
    yield from to_batches(
        node.row(position) for position, node in enumerate(open_nodes)
    )


def _reduce_segment(
    segment: Sequence[_Node], has_neighbours: bool
) -> tuple[list[_Node], list[_Node]]:
    """Reduce a contiguous segment of the sorted rows and return its finalized nodes and its open nodes.

    The open nodes form a valid segment too: they are bounded by copies of the first and last node without statistics.
    """
    boundaries = [
        _Node(*node.tail(2), node.depth) for node in (segment[0], segment[-1])
    ]
    nodes_by_depth = defaultdict(list)
    for position, node in enumerate(segment):
        node.is_open = has_neighbours and position in (0, len(segment) - 1)
        nodes_by_depth[node.depth].append(node)

    finalized, open_nodes, child_level = [], [], {}
    for depth in range(max(nodes_by_depth), -1, -1):
        level = {}
        for node in nodes_by_depth.pop(depth, ()):
            _merge_into_level(level, node)
        for child in child_level.values():
            child.parent = _merge_into_level(level, child.truncated())
        for node in level.values():
            if node.is_open:
                node.has_survived = True
            else:
                node.finish()
            (open_nodes if node.is_open else finalized).append(node)
        child_level = level
    return finalized, [boundaries[0], *open_nodes, boundaries[1]] if open_nodes else []


def _merge_into_level(level: dict[bytes, _Node], node: _Node) -> _Node:
    merged = level.setdefault(node.key, node)
    if merged is not node:
        merged.absorb(node)
    return merged
