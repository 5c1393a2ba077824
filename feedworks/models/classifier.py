"""Logistic regression with a time-based holdout, shared by the binary classification models."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.frames import create_local_df
from feedworks.workspace import checkpoint

logger = logging.getLogger(__name__)

_L2_PENALTY = 0.001
_MAX_ITERATIONS = 40
_TOLERANCE = 1e-4
_SCORE_DIGITS = 5


@dataclass(frozen=True)
class TrainingResult:
    """Predictions for every input row, and evaluation metrics computed on the holdout set."""

    predictions: DataFrame
    quality: Mapping[str, float | None]


def assign_data_split(label: Column, in_training_period: Column) -> Column:
    """Return ``unlabelled`` for a null label, ``train`` within the training period, and ``test`` otherwise."""
    return (
        F.when(label.isNull(), "unlabelled")
        .when(in_training_period, "train")
        .otherwise("test")
    )


def build_feature_array(features: Sequence[str]) -> Column:
    """Combine SQL expressions into an array of doubles, replacing nulls with 0."""
    return F.expr(
        f"array({', '.join(f'coalesce(double({feature}), 0D)' for feature in features)})"
    )


def train_classifier(examples_df: DataFrame, output_dir: str) -> TrainingResult:
    """Fit and save a model that predicts the boolean ``label`` from ``features``, using rows whose ``split`` is train.

    One all-zero example per class acts as a prior, so an empty or single-class training set still produces a model.
    """
    examples_df = checkpoint(examples_df)
    size_row = examples_df.select(F.size("features")).first()
    zero_features = [0.0] * (size_row[0] if size_row else 1)
    prior_df = create_local_df(
        examples_df.sparkSession,
        [(False, zero_features), (True, zero_features)],
        "label boolean, features array<double>",
    )
    train_df = (
        examples_df.filter("split = 'train'")
        .select("label", "features")
        .unionByName(prior_df.coalesce(1))
    )
    estimator = LogisticRegression(
        regParam=_L2_PENALTY,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
        featuresCol="_vector",
    )
    model = estimator.fit(
        train_df.select(
            F.col("label").cast("double"), array_to_vector("features").alias("_vector")
        )
    )
    model.save(f"{output_dir}/model")
    scored_df = score(model, examples_df)
    return TrainingResult(
        scored_df, {"test_auc": area_under_roc(scored_df.filter("split = 'test'"))}
    )


def load_classifier(output_dir: str) -> LogisticRegressionModel:
    """Load the model saved by :func:`train_classifier`."""
    return LogisticRegressionModel.load(f"{output_dir}/model")


def score(model: LogisticRegressionModel, examples_df: DataFrame) -> DataFrame:
    """Add the positive-class ``probability`` to rows with ``features``."""
    scored_df = model.transform(
        examples_df.withColumn("_vector", array_to_vector("features"))
    )
    return scored_df.select(
        *examples_df.columns, vector_to_array("probability")[1].alias("probability")
    )


def area_under_roc(scored_df: DataFrame) -> float | None:
    """Compute the area under the ROC curve, or return None if either class is absent.

    Scores are rounded to five decimal places and aggregated first, so the global sort covers at most 100,001 rows.
    """
    histogram_df = scored_df.groupBy(
        F.round("probability", _SCORE_DIGITS).alias("step")
    ).agg(
        F.expr("double(count_if(label)) as yes"),
        F.expr("double(count_if(not label)) as no"),
    )
    cumulative_df = histogram_df.withColumn(
        "no_so_far", F.sum("no").over(Window.orderBy("step"))
    )
    return cumulative_df.agg(
        F.expr("try_divide(sum(yes * (no_so_far - no / 2)), sum(yes) * sum(no))")
    ).first()[0]


def save_report(
    spark: SparkSession, output_dir: str, metrics: Mapping[str, float | None]
) -> None:
    """Log a model's evaluation metrics and write them as JSON alongside the model."""
    logger.info("model in %s: %s", output_dir, metrics)
    create_local_df(spark, metrics.items(), "metric string, value double").coalesce(
        1
    ).write.json(f"{output_dir}/report")
