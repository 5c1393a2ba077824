"""Segment phone numbers by usage and spend, using k-means on log-transformed features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.frames import create_local_df
from feedworks.functions.numbers import finite_or_null
from feedworks.workspace import checkpoint

_MEAN_SOURCE_COLUMNS = {
    "mean_call": "ll_call",
    "mean_sms": "ll_sms",
    "mean_total": "bill_total",
}
_FEATURES = tuple(f"log1p({name})" for name in _MEAN_SOURCE_COLUMNS)

Centroids = Sequence[Sequence[float]]


def compute_usage_means(bills_df: DataFrame) -> DataFrame:
    """Compute mean call usage, SMS usage and bill total per phone number. Null or negative means become 0."""
    mean_cols = (
        F.greatest(F.avg(finite_or_null(source)), F.lit(0.0)).alias(name)
        for name, source in _MEAN_SOURCE_COLUMNS.items()
    )
    return bills_df.groupBy("phone_number").agg(*mean_cols)


def train_segments(
    bills_df: DataFrame, output_dir: str, segments: int = 4
) -> DataFrame:
    """Fit and save the centroids, and return the output of :func:`compute_usage_means` with a ``segment`` column.

    Segments are numbered from 1 in ascending order of spend.
    """
    means_df = checkpoint(compute_usage_means(bills_df))
    centroids = []
    if not means_df.isEmpty():
        features_df = means_df.select(
            array_to_vector(F.expr(f"array({', '.join(_FEATURES)})")).alias("features")
        )
        fitted_centroids = (
            KMeans(k=segments, seed=1, maxIter=50, tol=0.005)
            .fit(features_df)
            .clusterCenters()
        )
        centroids = sorted(
            (centroid.tolist() for centroid in fitted_centroids),
            key=lambda centroid: centroid[::-1],
        )
    centroids_df = create_local_df(
        bills_df.sparkSession,
        enumerate(centroids, start=1),
        "segment int, centre array<double>",
    )
    centroids_df.coalesce(1).write.parquet(f"{output_dir}/model")
    return assign_segments(means_df, centroids)


def load_centroids(spark: SparkSession, output_dir: str) -> Centroids:
    """Load the centroids saved by :func:`train_segments`, in segment order."""
    return [
        row.centre
        for row in sorted(spark.read.parquet(f"{output_dir}/model").collect())
    ]


def assign_segments(means_df: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the ``segment`` of the nearest centroid to the output of :func:`compute_usage_means`."""

    def build_candidate(segment: int, centroid: Sequence[float]) -> Column:
        squared_distance = sum(
            (F.expr(feature) - coordinate) ** 2
            for feature, coordinate in zip(_FEATURES, centroid)
        )
        return F.struct(
            squared_distance.alias("distance"), F.lit(segment).alias("segment")
        )

    candidates = [
        build_candidate(segment, centroid)
        for segment, centroid in enumerate(centroids or [[0.0]], start=1)
    ]
    return means_df.withColumn("segment", F.array_min(F.array(*candidates))["segment"])
