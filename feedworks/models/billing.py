"""Pay type and lapse (churn) risk classifiers, trained on each phone number's monthly bills."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.functions.codes import POSTPAID, PREPAID
from feedworks.functions.numbers import finite_or_null
from feedworks.models.classifier import (
    TrainingResult,
    assign_data_split,
    build_feature_array,
    save_report,
    train_classifier,
)
from feedworks.operators.billing import calendar_month_window, filter_valid_month_bills
from feedworks.operators.drift import compute_population_stability
from feedworks.schemas import MEASURES

_MONTHLY_KEY = ("phone_number", "issue_month")

# Each measure's log-scaled value, plus zero and null indicators, which are often more predictive than the value.
_LEVEL_FEATURES = tuple(
    feature
    for name in MEASURES
    for feature in (f"log1p(greatest({name}, 0))", f"{name} = 0", f"{name} is null")
)

# Usage drops well below a phone number's historical level before it lapses.
_TREND_MEASURES = ("ll_call", "ll_sms", "ll_data", "bill_total", "main_balance")


def aggregate_monthly_measures(bills_df: DataFrame) -> DataFrame:
    """Return each measure's maximum finite value per phone number and valid month, and ``pay_type`` if unambiguous."""
    is_postpaid_sql = f"case when pay_type in ('{PREPAID}', '{POSTPAID}') then pay_type = '{POSTPAID}' end"
    pay_type_sql = f"case when bool_and({is_postpaid_sql}) then '{POSTPAID}' when not bool_or({is_postpaid_sql}) then '{PREPAID}' end"
    max_measures = (F.max(finite_or_null(name)).alias(name) for name in MEASURES)
    return (
        filter_valid_month_bills(bills_df)
        .groupBy(*_MONTHLY_KEY)
        .agg(F.expr(pay_type_sql).alias("pay_type"), *max_measures)
    )


def train_pay_type(
    bills_df: DataFrame, last_training_month: str, output_dir: str
) -> TrainingResult:
    """Train a postpaid vs. prepaid classifier on the measures alone and predict each month's ``postpaid_probability``."""
    label = F.col("pay_type") == POSTPAID
    examples_df = aggregate_monthly_measures(bills_df).select(
        *_MONTHLY_KEY,
        "pay_type",
        label.alias("label"),
        assign_data_split(label, F.col("issue_month") <= last_training_month).alias(
            "split"
        ),
        build_feature_array(_LEVEL_FEATURES).alias("features"),
    )
    result = train_classifier(examples_df, output_dir)
    save_report(bills_df.sparkSession, output_dir, result.quality)
    predictions_df = result.predictions.selectExpr(
        *_MONTHLY_KEY, "pay_type", "split", "probability as postpaid_probability"
    )
    return TrainingResult(predictions_df, result.quality)


def train_lapse_risk(
    bills_df: DataFrame, last_training_month: str, output_dir: str
) -> TrainingResult:
    """Train a classifier on billing history to predict the ``risk`` that a phone number has no bill next month.

    The report also includes ``score_psi``, the population stability index of test scores against training scores.
    """
    latest_month = (
        filter_valid_month_bills(bills_df).agg(F.max("issue_month")).first()[0]
    )
    is_lapsed = F.when(
        F.col("issue_month") < latest_month,
        F.count("*").over(calendar_month_window(1, 1)) == 0,
    )
    history_window = calendar_month_window(Window.unboundedPreceding, -1)
    log_changes = {
        f"{name}_change": F.ln(name) - F.avg(F.ln(name)).over(history_window)
        for name in _TREND_MEASURES
    }
    decline_features = [
        f"least({change_col} + {margin}, 0)"
        for change_col in log_changes
        for margin in (0, 0.7)
    ]
    features = [
        *_LEVEL_FEATURES,
        *decline_features,
        f"pay_type = '{POSTPAID}'",
        "bill_total_change is null",
    ]
    examples_df = (
        aggregate_monthly_measures(bills_df)
        .withColumns({"label": is_lapsed, **log_changes})
        .select(
            *_MONTHLY_KEY,
            "label",
            assign_data_split(
                F.col("label"), F.col("issue_month") <= last_training_month
            ).alias("split"),
            build_feature_array(features).alias("features"),
        )
    )
    result = train_classifier(examples_df, output_dir)
    train_df, test_df = (
        result.predictions.filter(F.col("split") == name) for name in ("train", "test")
    )
    stability_df = compute_population_stability(
        train_df, test_df, ["probability"], ["estimated_quantiles"]
    )
    metrics = {**result.quality, "score_psi": stability_df.first().psi}
    save_report(bills_df.sparkSession, output_dir, metrics)
    return TrainingResult(
        result.predictions.selectExpr(
            *_MONTHLY_KEY, "label as lapsed", "split", "probability as risk"
        ),
        metrics,
    )
