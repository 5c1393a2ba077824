import math
import random

import pytest
from pyspark.sql import functions as F

from feedworks.frames import create_local_df
from feedworks.llm import queries, queries_sql
from feedworks.llm.search import quantize, top_k
from tests.llm.support import read_sample_rows
from tests.support.compare import assert_matches_sql, assert_rows, get_final_plan


def reference_top_k(rows, stride, k):
    vectors = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    neighbors = []
    for query in sorted(vec_id for vec_id in vectors if vec_id % stride == 0):
        scores = [
            (-sum(map(int.__mul__, vectors[query], vectors[candidate])), candidate)
            for candidate in set(vectors) - {query}
        ]
        neighbors += [
            (query, rank, candidate, -score)
            for rank, (score, candidate) in enumerate(sorted(scores)[:k], 1)
        ]
    return neighbors


def search(spark, rows, stride, k, **sizes):
    vectors = quantize(
        create_local_df(
            spark, rows, "vec_id bigint, embedding array<float>"
        ).withColumn("terms", F.lit(1))
    )
    vectors = vectors.withColumns(
        dict.fromkeys(["shard", "block", "score", "rank"], F.lit("in the way"))
    )
    return sorted(
        map(
            tuple,
            top_k(
                vectors.filter(F.col("vec_id") % stride == 0), vectors, k, **sizes
            ).collect(),
        )
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_rows": 3, "block_rows": 7}])
def test_top_k_matches_brute_force_on_sparse_tied_and_edge_case_vectors(spark, sizes):
    rng = random.Random(1)
    values = [0.0, 0.0, 0.0, 0.5, -0.5, -0.001, 4096.0]
    rows = [
        (vec_id, rng.choices(values, k=rng.choice([3, 6]))) for vec_id in range(-10, 90)
    ]
    rows += [
        rows[0],
        rows[1],
        (None, [1.0]),
        (100, None),
        (105, [1.0, None]),
        (110, [math.nan]),
        (115, [-math.inf]),
    ]
    rows += [(120, []), (125, [0.25] * 5000)]
    assert search(spark, rows, 5, 4, **sizes) == reference_top_k(rows, 5, 4)


def test_candidates_are_shuffled_once_regardless_of_query_block_count(spark):
    vectors = quantize(
        spark.range(60).selectExpr("id as vec_id", "array(id % 7, id % 5) as embedding")
    )
    upstream_plan = get_final_plan(
        top_k(vectors, vectors, 2, shard_rows=10, block_rows=2)
    ).partition("MapInArrow")[2]
    assert upstream_plan.count("Exchange") == 1 and "Generate" not in upstream_plan


def test_distinct_vectors_with_same_id_are_ranked_separately(spark):
    rows = [(0, [1.0]), (0, [-1.0]), (1, [1.0]), (1, [2.0]), (3, [-1.0])]
    vectors = quantize(
        create_local_df(spark, rows, "vec_id bigint, embedding array<float>"), scale=1
    )
    result_df = top_k(vectors.filter("vec_id = 0"), vectors, 2)
    assert_rows(result_df, [(0, 1, 1, 2), (0, 2, 1, 1), (0, 1, 3, 1), (0, 2, 1, -1)])


def test_fewer_candidates_than_k(spark):
    assert search(spark, [(0, [1.0]), (1, [-1.0])], 2, 5) == [(0, 1, 1, -65536)]
    assert (
        search(spark, [(0, [1.0])], 2, 5)
        == search(spark, [(1, [1.0])], 2, 5)
        == search(spark, [], 2, 5)
        == []
    )


def test_nearest_vectors_query_matches_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "embeddings", ["vec_id", "embedding"])
    assert sorted(
        map(tuple, queries.nearest_vectors(spark, sample_dir).collect())
    ) == reference_top_k(rows, 50, 5)


def test_nearest_vectors_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, sample_dir),
        sample_dir,
        queries_sql.NEAREST_VECTORS,
    )
