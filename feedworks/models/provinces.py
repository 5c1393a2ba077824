"""Predict the province of an address from labelled examples instead of a list of spellings.

The model is a table of n-gram features (the ``cue`` column) with a weight per associated province. Training is an
aggregation and prediction is a join, so the vocabulary can grow to any size. Ward and district names are features too,
so the province can be inferred even when the address omits it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.frames import repartition_small_scan
from feedworks.functions.text import words
from feedworks.models.classifier import TrainingResult, save_report
from feedworks.operators.joins import lookup_join
from feedworks.workspace import checkpoint

# Pseudocount added to a feature's total count when computing its share for each province.
_SMOOTHING = 2

# Features with a lower share are noise. The threshold also leaves fewer than five provinces per feature.
_MIN_SHARE = 0.2

# Added to every address, so one with no other known feature falls back to the most frequent province.
_BIAS_FEATURE = "*"

_SUFFIX_LENGTH = 14


def fit_feature_weights(labelled_df: DataFrame) -> DataFrame:
    """Fit the ``cue, province, weight`` model table on deduplicated ``address, province`` rows."""
    counts_df = (
        _extract_ngram_features(labelled_df.select("address", "province").distinct())
        .groupBy("cue", "province")
        .count()
    )
    feature_window = Window.partitionBy("cue")
    shares_df = counts_df.withColumns(
        {
            "share": F.col("count")
            / (F.sum("count").over(feature_window) + _SMOOTHING),
            "top": F.max("count").over(feature_window),
        }
    )
    informative_df = shares_df.filter(
        f"if(cue = '{_BIAS_FEATURE}', count = top, share > {_MIN_SHARE})"
    )
    return informative_df.selectExpr(
        "cue",
        "province",
        f"if(cue = '{_BIAS_FEATURE}', 0, pow(ln(1 - share), 2)) as weight",
    )


def predict_provinces(addresses_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add ``predicted_province``, the province with the highest total weight. Each ``address`` must be unique."""
    return (
        lookup_join(
            _extract_ngram_features(repartition_small_scan(addresses_df, "address")),
            model_df,
            ["cue"],
            "left",
        )
        .filter(f"weight is not null or cue = '{_BIAS_FEATURE}'")
        .groupBy(*addresses_df.columns, "province")
        .agg(F.round(F.sum("weight"), 9).alias("weight"))
        .groupBy(*addresses_df.columns)
        .agg(F.expr("max(struct(weight, province)).province as predicted_province"))
    )


def train_provinces(
    df: DataFrame, in_training_period: Column, output_dir: str
) -> TrainingResult:
    """Fit on the training period, predict every distinct address, and measure accuracy on unseen addresses."""
    spark = df.sparkSession
    is_training = F.coalesce(in_training_period & F.isnotnull("province"), F.lit(False))
    examples_df = df.filter("address is not null").select(
        "address", "province", is_training.alias("is_training")
    )
    fit_feature_weights(examples_df.filter("is_training")).write.parquet(
        f"{output_dir}/model"
    )
    addresses_df = checkpoint(
        examples_df.groupBy("address").agg(
            F.bool_or("is_training").alias("in_training")
        )
    )
    predictions_df = checkpoint(
        predict_provinces(addresses_df, spark.read.parquet(f"{output_dir}/model"))
    )

    label_counts_df = (
        examples_df.filter("province is not null")
        .groupBy("address", "province")
        .count()
    )
    unseen_df = label_counts_df.join(
        predictions_df.filter("not in_training"), "address"
    )
    accuracy = unseen_df.agg(
        F.expr("sum(if(province = predicted_province, count, 0)) / sum(count)")
    ).first()[0]
    metrics = {"unseen_address_accuracy": accuracy}
    save_report(spark, output_dir, metrics)
    return TrainingResult(predictions_df, metrics)


def _extract_ngram_features(df: DataFrame) -> DataFrame:
    """Explode each address into word unigrams, word bigrams and character 5-grams of its suffix.

    The character n-grams make the model tolerant of typos in the province name.
    """
    bigrams = "zip_with(_words, slice(_words, 2, size(_words)), (first, second) -> concat(first, second))"
    suffix = f"right(array_join(_words, ''), {_SUFFIX_LENGTH})"
    char_ngrams = f"transform(regexp_extract_all({suffix}, '(?=(.{{5}}))'), run -> concat('~', run))"
    features = f"array_distinct(array_compact(concat(array('{_BIAS_FEATURE}'), _words, {bigrams}, {char_ngrams})))"
    return df.withColumn("_words", words("address")).selectExpr(
        *df.columns, f"explode({features}) as cue"
    )
