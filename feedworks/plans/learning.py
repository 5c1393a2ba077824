"""Model training queries. Each saves its model to ``folder``, by default a new path in the shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.dates import is_valid_month
from feedworks.models.billing import train_lapse_risk, train_pay_type
from feedworks.models.ownership import train_ownership
from feedworks.models.provinces import train_provinces
from feedworks.models.segments import train_segments
from feedworks.plans.defaults import SAMPLE_KEY
from feedworks.plans.inputs import read_registered_records
from feedworks.sources.tables import read_table
from feedworks.workspace import new_scratch_path

LAST_BILLING_TRAINING_MONTH = "202109"
LAST_ADDRESS_TRAINING_MONTH = "202106"
FIRST_OWNERSHIP_TEST_DAY = "2022-10-01"


def learn_owner_match(
    spark: SparkSession, data_dir: str, folder: str | None = None, key: str = SAMPLE_KEY
) -> DataFrame:
    """Predict the probability that each collected record belongs to its phone number's registered owner."""
    folder = folder or new_scratch_path(spark, "ownership")
    return train_ownership(
        read_registered_records(spark, data_dir, key), FIRST_OWNERSHIP_TEST_DAY, folder
    ).predictions


def learn_province(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Predict the province of every registered address, including those that rule-based matching cannot resolve."""
    is_training = is_valid_month("import_month") & (
        F.col("import_month") <= LAST_ADDRESS_TRAINING_MONTH
    )
    history = read_table(spark, data_dir, "subscriber_history")
    return train_provinces(
        history, is_training, folder or new_scratch_path(spark, "provinces")
    ).predictions


def learn_pay_type(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Predict the probability that each phone number is postpaid in each month, to impute missing bill pay types."""
    bills = read_table(spark, data_dir, "bill_history")
    return train_pay_type(
        bills,
        LAST_BILLING_TRAINING_MONTH,
        folder or new_scratch_path(spark, "pay_type"),
    ).predictions


def learn_lapse_score(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Predict, per phone number and month, the risk of having no bill in the following month."""
    bills = read_table(spark, data_dir, "bill_history")
    return train_lapse_risk(
        bills,
        LAST_BILLING_TRAINING_MONTH,
        folder or new_scratch_path(spark, "lapse_risk"),
    ).predictions


def learn_usage_segments(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Cluster phone numbers into four segments by usage and spend."""
    return train_segments(
        read_table(spark, data_dir, "bill_history"),
        folder or new_scratch_path(spark, "segments"),
    )
