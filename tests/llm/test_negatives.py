"""Test hard negative mining against brute-force scoring, and the Hilbert curve and zone maps used for pruning."""

import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedworks.frames import create_local_df
from feedworks.llm.hilbert import compute_hilbert_indices
from feedworks.llm.negatives import mine_hard_negatives, quantize
from feedworks.llm.queries import build_hard_negatives
from feedworks.llm.vector_blocks import VectorBlocks, score_bounds
from tests.llm.support import CONFLICTING_COLUMN_NAMES, read_sample_rows
from tests.support.compare import assert_rows

VECTOR_SCHEMA = "vec_id long, label long, vector array<long>"


def reference_triples(anchors, candidates, num_positives=5, num_negatives=10):
    for anchor_id, label, vector in anchors:
        scored = sorted(
            (
                -max(
                    min(
                        sum(x * y for x, y in zip(vector, candidate_vector)), 2**63 - 1
                    ),
                    -(2**63),
                ),
                candidate_id,
                candidate_label == label,
            )
            for candidate_id, candidate_label, candidate_vector in candidates
            if candidate_id != anchor_id
        )
        positives, negatives = (
            [
                (-score, vec_id)
                for score, vec_id, same_label in scored
                if same_label == is_positive
            ]
            for is_positive in (True, False)
        )
        for positive_score, positive_id in positives[:num_positives]:
            hard_negatives = [
                negative
                for negative in negatives
                if 30 * positive_score <= 100 * negative[0] <= 90 * positive_score
            ]
            for rank, (score, negative_id) in enumerate(
                hard_negatives[:num_negatives], 1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, score


def table(spark, rows):
    extra_columns = dict.fromkeys(
        [
            *CONFLICTING_COLUMN_NAMES.split(),
            "position",
            "stripe",
            "windows",
            "score",
            "anchor_key",
        ],
        F.lit("extra"),
    )
    return create_local_df(spark, rows, VECTOR_SCHEMA).withColumns(extra_columns)


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2), (9, 1)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    hilbert_indices = [row.tobytes() for row in compute_hilbert_indices(cells, bits)]
    assert len(set(hilbert_indices)) == len(cells)
    path = cells[sorted(range(len(cells)), key=hilbert_indices.__getitem__)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_score_bounds_are_attained_at_bounding_box_corners():
    rng = np.random.default_rng(1)
    anchors, (lows, highs) = rng.integers(-9, 9, (20, 3)), np.sort(
        rng.integers(-9, 9, (2, 1, 3)), axis=0
    )
    scores = anchors @ np.array(list(itertools.product(*zip(lows[0], highs[0])))).T
    lower_bounds, upper_bounds = score_bounds(anchors, lows, highs)
    assert (lower_bounds[:, 0] == scores.min(axis=1)).all() and (
        upper_bounds[:, 0] == scores.max(axis=1)
    ).all()


def test_sample_data_matches_brute_force_scoring(spark, sample_dir):
    embeddings = read_sample_rows(
        sample_dir, "embeddings", ("vec_id", "label", "embedding")
    )
    rows = [
        (vec_id, label, [math.floor(256 * x) for x in embedding])
        for vec_id, label, embedding in embeddings
    ]
    expected = list(reference_triples([row for row in rows if row[0] % 100 == 0], rows))
    assert expected
    assert_rows(
        build_hard_negatives(spark.read.parquet(f"{sample_dir}/embeddings.parquet")),
        expected,
    )


def test_handles_ties_duplicate_vectors_and_edge_cases_across_blocks(spark):
    rng = random.Random(2)
    rows = [
        (
            n,
            n % 3,
            [2, 1, 2] if n % 3 == n % 2 else [rng.randint(-3, 3) for _ in range(3)],
        )
        for n in range(600)
    ]
    rows += [
        (-1, 0, []),
        (-2, 1, [5]),
        (-3, 2, [1, 1, 1, 9]),
        (-3, 1, [3, 3]),
        (-4, 7, [1, 2, 3]),
        (-5, 8, [-1, 0, 0]),
    ]
    rows += [
        (-6, 8, [1, 0, 0]),
        (-7, 9, [2**62, 3]),
        (-8, 9, [2**40 + 1, -(2**62)]),
        (-9, 5, [2**39, 2**21 + 1]),
    ]
    anchors = [*rows[:40], *rows[600:], (999, 0, [1, 0, 0, 0, 0, 7])]
    invalid_rows = [
        (None, 0, [9, 9]),
        (700, None, [9, 9]),
        (701, 0, None),
        (702, 0, [9, None]),
    ]
    triples_df = mine_hard_negatives(
        table(spark, anchors * 2 + invalid_rows),
        table(spark, rows + rows[:50] + invalid_rows),
        3,
        4,
        block_rows=4,
    )
    assert_rows(triples_df, list(reference_triples(anchors, rows, 3, 4)))


@pytest.fixture
def read(monkeypatch):
    """Record the vector blocks (Parquet row groups) read by this process."""
    blocks_read = []
    read_row_group = pq.ParquetFile.read_row_group

    def record_read(file, block, *args, **kwargs):
        blocks_read.append(block)
        return read_row_group(file, block, *args, **kwargs)

    monkeypatch.setattr(pq.ParquetFile, "read_row_group", record_read)
    return blocks_read


def test_zone_maps_prune_blocks_outside_score_window(spark, read):
    vectors_df = spark.range(4096).selectExpr(
        "id as vec_id", "1L as label", "array(id % 64, id div 64) as vector"
    )
    blocks = VectorBlocks.write(vectors_df, block_rows=16)
    anchor = {
        "anchor_key": 0,
        "vec_id": -1,
        "label": 0,
        "vector": [1, 1],
        "windows": [{"low": 30, "high": 90}],
    }
    hits = [
        blocks.search_stripe(stripe, pa.RecordBatch.from_pylist([anchor]), 1, False)
        for stripe in range(16)
    ]
    assert max(pa.Table.from_batches(hits)["score"].to_pylist()) == 90
    assert len(read) < 0.2 * 4096 / 16


def test_label_filter_prunes_blocks_in_high_dimensions(spark, read):
    vector_expr = (
        "transform(sequence(1, 64), axis -> xxhash64(id, axis) % 100) as vector"
    )
    vectors_df = spark.range(2000).selectExpr(
        "id as vec_id", "if(id < 3, 7L, 1L) as label", vector_expr
    )
    blocks = VectorBlocks.write(vectors_df, block_rows=16)
    unbounded_window = {"low": -(2**63), "high": 2**63 - 1}
    for label, same_label in ((7, True), (1, False)):
        read.clear()
        anchor = {
            "anchor_key": 0,
            "vec_id": -1,
            "label": label,
            "vector": [1] * 64,
            "windows": [unbounded_window],
        }
        anchors = pa.RecordBatch.from_pylist([anchor])
        hits = [
            blocks.search_stripe(stripe, anchors, 5, same_label)
            for stripe in range(blocks.stripes)
        ]
        assert sorted(pa.Table.from_batches(hits)["found_id"].to_pylist()) == [0, 1, 2]
        assert len(read) <= 3


def test_invalid_embeddings_and_empty_inputs_produce_no_rows(spark):
    rows = [
        (0, 1, [0.5, -0.001]),
        (1, 1, None),
        (2, 1, [None]),
        (3, 1, [math.nan]),
        (4, 1, [-math.inf]),
    ]
    vectors_df = quantize(
        create_local_df(spark, rows, "vec_id long, label int, embedding array<float>")
    )
    assert_rows(vectors_df, [(0, 1, [128, -1])])
    assert (
        mine_hard_negatives(vectors_df, vectors_df.limit(0)).isEmpty()
        and mine_hard_negatives(vectors_df.limit(0), vectors_df).isEmpty()
    )
