"""Labelled integer vectors stored in Parquet blocks, with exact top-k search in score windows using block pruning.

Vectors are sorted along a Hilbert curve and split into blocks of one row group each, so every block has a small
bounding box. That box is the block's zone map: the minimum and maximum of each dimension. Interval arithmetic on the
box bounds the inner product of an anchor with any vector in the block, and a block is read only for anchors with a
window that overlaps those bounds. Once a window holds k results, its lower bound is raised to the k-th best score,
since lower scores can no longer qualify. The zone map also includes the block's labels, so vectors with a rare label
are found without scoring all the others.

Blocks are never shuffled. They are partitioned into a fixed number of stripes, and each task searches one stripe for a
batch of anchors that are adjacent on the curve. Shuffle size therefore grows only with the number of anchors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.filesystem import qualified
from feedworks.frames import get_shuffle_partitions
from feedworks.llm.arrays import binary_array, one_list, concat_ranges, find_runs
from feedworks.llm.frames import (
    ROW_GROUP_OPTION,
    Batches,
    make_batch_udf,
    map_batches,
    iter_parquet_files,
)
from feedworks.llm.hilbert import compute_hilbert_indices
from feedworks.workspace import new_scratch_path

BLOCK_ROWS = 512
MAX_STRIPES = 16

_CURVE_BITS = 4
_BLOCKS_PER_FILE = 1024
_MIN_BLOCKS_PER_STRIPE = 32
_ANCHOR_BATCH_SIZE = 1024
_MIN_ANCHORS_PER_TASK = 256
_MAX_EXACT_DOUBLE_INT = 2**53
_SCORE_LIMITS = np.iinfo(np.int64)

_BLOCK_COLUMNS = ("lows", "highs", "ids", "labels", "vectors")
_HIT_COLUMNS = ("anchor_key", "window", "found_id", "score")


@dataclass(frozen=True)
class QuantizationGrid:
    """The grid for the Hilbert curve, with equal-width cells from ``lows`` to ``highs`` in every dimension."""

    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def around(cls, vectors: DataFrame) -> QuantizationGrid:
        """Build a grid that covers all values of the ``vector`` column. It always has at least one dimension."""
        dimension_bounds = (
            vectors.select(F.posexplode("vector"))
            .groupBy("pos")
            .agg(F.min("col"), F.max("col"))
        )
        _, lows, highs = np.array(
            sorted(dimension_bounds.collect()) or [(0, 0, 0)], float
        ).T
        return cls(lows, highs)

    def position(self, spark: SparkSession) -> Column:
        """Return the Hilbert index of the ``vector`` column as a binary sort key."""

        def compute_sort_keys(vectors: pa.Array) -> pa.Array:
            scaled = (self.matrix(vectors) - self.lows) / (self.highs - self.lows + 1)
            keys = compute_hilbert_indices(
                np.clip(scaled * 2**_CURVE_BITS, 0, 2**_CURVE_BITS - 1), _CURVE_BITS
            )
            return binary_array(keys.ravel(), np.full(len(keys), keys.shape[1]))

        return make_batch_udf(spark, compute_sort_keys, "binary")("vector")

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        """Convert vectors to matrix rows, zero-padded or truncated to the grid's number of dimensions.

        Truncation does not change inner products, because the extra components would only be multiplied by zero.
        """
        lengths = vectors.value_lengths().to_numpy()
        num_dimensions = len(self.lows)
        padded = np.zeros((len(vectors), lengths.max(initial=num_dimensions)), np.int64)
        padded.ravel()[
            concat_ranges(np.arange(len(vectors)) * padded.shape[1], lengths)
        ] = vectors.flatten().to_numpy()
        return padded[:, :num_dimensions]


@dataclass(frozen=True)
class VectorBlocks:
    """Vector blocks stored by :meth:`write` in ``folder``, which executors must be able to read with PyArrow."""

    folder: str
    grid: QuantizationGrid
    stripes: int

    @classmethod
    def write(cls, vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> VectorBlocks:
        """Write the distinct ``vec_id, label, vector`` rows to shared storage. The input must not contain nulls."""
        spark = vectors.sparkSession
        grid = QuantizationGrid.around(vectors)
        num_stripes = min(
            vectors.count() // (block_rows * _MIN_BLOCKS_PER_STRIPE) + 1, MAX_STRIPES
        )
        # Partitioning by id as well avoids skew when many vectors are identical.
        with_position = vectors.select(
            "vec_id", "label", "vector", grid.position(spark).alias("position")
        )
        sorted_vectors = (
            with_position.repartitionByRange("position", "vec_id")
            .distinct()
            .sortWithinPartitions("position", "vec_id")
        )

        def split_into_blocks(batches: Batches) -> Batches:
            for batch in batches:
                for start in range(0, len(batch), block_rows):
                    yield _block(batch.slice(start, block_rows), grid)

        blocks = map_batches(
            sorted_vectors.drop("position"),
            split_into_blocks,
            ", ".join(f"{name} array<bigint>" for name in _BLOCK_COLUMNS),
        )
        stripe = (
            F.spark_partition_id() + F.monotonically_increasing_id() % 2**32
        ) % num_stripes
        folder = qualified(spark, new_scratch_path(spark, "blocks"))
        options = {ROW_GROUP_OPTION: 1, "maxRecordsPerFile": _BLOCKS_PER_FILE}
        blocks.withColumn("stripe", stripe).write.options(**options).partitionBy(
            "stripe"
        ).parquet(folder)
        return cls(folder, grid, num_stripes)

    def best_in_windows(
        self, anchors: DataFrame, k: int, same_label: bool
    ) -> DataFrame:
        """Return the top ``k`` vectors per anchor and window, as ``anchor_key, window, rank, found_id, score``.

        ``anchors`` has a unique ``anchor_key``, ``vec_id, label, vector`` and ``windows``, an array of inclusive
        ``low, high`` ranges of the inner product; ``window`` is an index into that array. Candidates must have the
        anchor's label if ``same_label`` is true and a different label otherwise, and the anchor's own id is always
        excluded. Results are ranked by descending score, then by ascending id.
        """

        def search_partition(batches: Batches) -> Batches:
            for batch in batches:
                for start, length in zip(*find_runs(batch["stripe"].to_numpy())):
                    for offset in range(start, start + length, _ANCHOR_BATCH_SIZE):
                        anchor_batch = batch.slice(
                            offset, min(_ANCHOR_BATCH_SIZE, start + length - offset)
                        )
                        yield self.search_stripe(
                            batch["stripe"][start].as_py(), anchor_batch, k, same_label
                        )

        num_partitions = min(
            anchors.count() * self.stripes // _MIN_ANCHORS_PER_TASK + 1,
            get_shuffle_partitions(anchors),
        )
        partitioned_anchors = (
            anchors.select("anchor_key", "vec_id", "label", "vector", "windows")
            .withColumn("position", self.grid.position(anchors.sparkSession))
            .withColumn(
                "stripe", F.explode(F.sequence(F.lit(0), F.lit(self.stripes - 1)))
            )
            .repartitionByRange(num_partitions, "stripe", "position", "vec_id")
            .sortWithinPartitions("stripe", "position")
        )
        hits = map_batches(
            partitioned_anchors,
            search_partition,
            ", ".join(f"{name} bigint" for name in _HIT_COLUMNS),
        )
        rank = F.row_number().over(
            Window.partitionBy("anchor_key", "window").orderBy(
                F.desc("score"), "found_id"
            )
        )
        return hits.withColumn("rank", rank).filter(F.col("rank") <= k)

    def search_stripe(
        self, stripe: int, anchors: pa.RecordBatch, k: int, same_label: bool
    ) -> pa.RecordBatch:
        """Search one stripe for a batch of anchors, returning partial results for :meth:`best_in_windows`."""
        search = _WindowedTopKSearch(anchors, self.grid, k, same_label)
        for file in iter_parquet_files(f"{self.folder}/stripe={stripe}"):
            zone_maps = file.read(["lows", "highs", "labels"], use_threads=False)
            lows, highs = (
                self.grid.matrix(zone_maps[bound].combine_chunks())
                for bound in ("lows", "highs")
            )
            min_scores, max_scores = score_bounds(search.vectors, lows, highs)
            # Visit the blocks with the highest upper bounds first, so that windows narrow early.
            for block_index in np.argsort(-max_scores.mean(axis=0)):
                labels = zone_maps["labels"][block_index].values.to_numpy()
                if len(
                    windows := search.windows_reaching(
                        min_scores[:, block_index], max_scores[:, block_index], labels
                    )
                ):
                    row_group = file.read_row_group(
                        block_index, ["ids", "vectors"], use_threads=False
                    )
                    search.score(
                        windows,
                        labels,
                        *(column[0].values.to_numpy() for column in row_group.columns),
                    )
        return pa.record_batch(list(search.hits()), _HIT_COLUMNS)


def score_bounds(
    anchors: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum possible inner product of each anchor with a point in each bounding box."""
    split_by_sign = np.hstack([np.maximum(anchors, 0), np.minimum(anchors, 0)])
    return _saturating_inner_products(
        split_by_sign, np.hstack([lows, highs])
    ), _saturating_inner_products(split_by_sign, np.hstack([highs, lows]))


def _saturating_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the exact inner products of all pairs of rows, clamped to the int64 range."""
    left_doubles = left.astype(float)
    right_doubles = right.astype(float)
    if (
        np.abs(left_doubles).sum(axis=1).max() * np.abs(right_doubles).max()
        < _MAX_EXACT_DOUBLE_INT
    ):
        return (left_doubles @ right_doubles.T).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.astype(object).T,
        _SCORE_LIMITS.min,
        _SCORE_LIMITS.max,
    ).astype(np.int64)


def _block(batch: pa.RecordBatch, grid: QuantizationGrid) -> pa.RecordBatch:
    vectors = grid.matrix(batch["vector"])
    fields = (
        vectors.min(axis=0),
        vectors.max(axis=0),
        batch["vec_id"],
        batch["label"],
        vectors.ravel(),
    )
    return pa.record_batch(list(map(one_list, fields)), _BLOCK_COLUMNS)


class _WindowedTopKSearch:
    """Search state for a batch of anchors: their flattened score windows and the running top k of each."""

    def __init__(
        self, anchors: pa.RecordBatch, grid: QuantizationGrid, k: int, same_label: bool
    ):
        self.k, self.same_label = k, same_label
        self.keys, self.ids, self.labels = (
            anchors[name].to_numpy() for name in ("anchor_key", "vec_id", "label")
        )
        self.vectors = grid.matrix(anchors["vector"])
        window_counts = anchors["windows"].value_lengths().to_numpy()
        self.owners = np.arange(len(anchors)).repeat(window_counts)
        self.places = concat_ranges(np.zeros_like(window_counts), window_counts)
        self.lows, self.highs = (
            np.array(anchors["windows"].flatten().field(bound))
            for bound in ("low", "high")
        )
        # Tie-breaker: a score equal to a window's lower bound qualifies only if the vector's id is at most this value.
        self.last_ids = np.full(len(self.lows), _SCORE_LIMITS.max)
        self.found = [np.zeros((3, 0), np.int64)]
        self.unranked = 0

    def windows_reaching(
        self, min_scores: np.ndarray, max_scores: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return the windows that overlap a block's score bounds, for anchors with an eligible label in ``labels``."""
        if self.same_label:
            has_eligible_label = np.isin(self.labels, labels)
        else:
            has_eligible_label = (self.labels != labels.min()) | (
                self.labels != labels.max()
            )
        overlaps = np.maximum(self.lows, min_scores[self.owners]) <= np.minimum(
            self.highs, max_scores[self.owners]
        )
        return (overlaps & has_eligible_label[self.owners]).nonzero()[0]

    def score(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        ids: np.ndarray,
        flat_vectors: np.ndarray,
    ) -> None:
        """Score a block's vectors and record those that fall within the given windows."""
        anchor_indices, window_to_anchor = np.unique(
            self.owners[windows], return_inverse=True
        )
        is_eligible = (
            (self.labels[anchor_indices, None] == labels) == self.same_label
        ) & (self.ids[anchor_indices, None] != ids)
        scores = _saturating_inner_products(
            self.vectors[anchor_indices], flat_vectors.reshape(len(ids), -1)
        )[window_to_anchor]
        lows, highs, last_ids = (
            bound[windows, None] for bound in (self.lows, self.highs, self.last_ids)
        )
        meets_lower_bound = (scores > lows) | ((scores == lows) & (ids <= last_ids))
        rows, columns = (
            is_eligible[window_to_anchor] & meets_lower_bound & (scores <= highs)
        ).nonzero()
        self.found.append(
            np.stack([windows[rows], ids[columns], scores[rows, columns]])
        )
        self.unranked += len(rows)
        if self.unranked * 4 >= self.k * len(self.lows):
            self._keep_best()

    def hits(self) -> tuple[np.ndarray, ...]:
        """Return the final results as arrays in ``_HIT_COLUMNS`` order."""
        windows, ids, scores = self._keep_best()
        return self.keys[self.owners[windows]], self.places[windows], ids, scores

    def _keep_best(self) -> np.ndarray:
        """Keep the top ``k`` hits per window, and raise each full window's lower bound to its k-th best score."""
        windows, ids, scores = candidates = np.hstack(self.found)
        candidates = candidates[:, np.lexsort((ids, ~scores, windows))]
        starts, lengths = find_runs(candidates[0])
        full_windows, kth_ids, kth_scores = candidates[
            :, starts[lengths >= self.k] + self.k - 1
        ]
        self.lows[full_windows], self.last_ids[full_windows] = kth_scores, kth_ids
        self.found, self.unranked = [
            candidates[:, concat_ranges(starts, np.minimum(lengths, self.k))]
        ], 0
        return self.found[0]
