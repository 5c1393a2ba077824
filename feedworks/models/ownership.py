"""Predict whether a collected record describes its phone number's registered owner, trained on manual labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.functions.codes import birth_year
from feedworks.functions.text import scrub, words
from feedworks.models.classifier import (
    TrainingResult,
    assign_data_split,
    build_feature_array,
    save_report,
    train_classifier,
)
from feedworks.operators.verification import (
    with_document_agreement,
    with_name_agreement,
)

# Match and mismatch are separate features, so a null field counts as neither.
_FEATURES = (
    *(
        f"{negation}{match_col}"
        for match_col in ("id_match", "dob_match", "year_match", "is_match")
        for negation in ("", "not ")
    ),
    "similarity - 0.5",
    "try_divide(size(array_intersect(_given, _known)), size(array_union(_given, _known))) - 0.25",
)


def build_ownership_features(paired_df: DataFrame) -> DataFrame:
    """Add ``features`` measuring how well each record matches the ``registered`` details of its phone number."""
    return (
        paired_df.transform(with_document_agreement)
        .transform(with_name_agreement, "fullname", "registered.fullname")
        .withColumns(
            {
                "year_match": birth_year(scrub("birth_year")).cast("int")
                == F.year("registered.dob"),
                "_given": words(scrub("address")),
                "_known": words("registered.address"),
            }
        )
        .select(*paired_df.columns, build_feature_array(_FEATURES).alias("features"))
    )


def train_ownership(
    paired_df: DataFrame, train_before: str, output_dir: str
) -> TrainingResult:
    """Train an ``is_owner`` classifier on records captured before the ``train_before`` date.

    Predictions have the columns ``record_id, split, probability``.
    """
    in_training_period = F.col("captured_at") < F.lit(train_before).cast(
        "timestamp_ntz"
    )
    examples_df = build_ownership_features(paired_df).select(
        "record_id",
        "features",
        F.col("is_owner").alias("label"),
        assign_data_split(F.col("is_owner"), in_training_period).alias("split"),
    )
    result = train_classifier(examples_df, output_dir)
    save_report(paired_df.sparkSession, output_dir, result.quality)
    return TrainingResult(
        result.predictions.select("record_id", "split", "probability"), result.quality
    )
