"""Test model quality on held-out data, absence of train/test leakage, and reloading of saved models."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedworks.models.classifier import load_classifier, score
from feedworks.models.ownership import build_ownership_features
from feedworks.models.segments import assign_segments, load_centroids
from feedworks.plans import learning
from feedworks.plans.defaults import SAMPLE_KEY
from feedworks.plans.inputs import read_registered_records
from tests.support.compare import assert_rows, collect_rows
from tests.support.plain_rules import is_month
from tests.support.tables import group_rows, read_rows, get_sample_dir, write_data_dir


def compute_roc_auc(labelled_scores):
    positives, negatives = (
        np.array([score for label, score in labelled_scores if label is target])
        for target in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def read_metrics_report(spark, model_dir):
    return {
        row.metric: row.value
        for row in spark.read.json(f"{model_dir}/report").collect()
    }


def group_bills_by_phone_and_month(data_dir):
    bills = (
        bill
        for bill in read_rows(data_dir, "bill_history")
        if is_month(bill.issue_month)
    )
    return group_rows(bills, lambda bill: (bill.phone_number, bill.issue_month))


def assign_split(label, month):
    return "unlabelled" if label is None else "train" if month <= "202109" else "test"


def test_pay_type_labels_and_probabilities(spark, data_dir):
    expected = []
    for (phone, month), bills in group_bills_by_phone_and_month(data_dir).items():
        pay_types = {bill.pay_type for bill in bills} & {"prepaid", "postpaid"}
        label = pay_types.pop() if len(pay_types) == 1 else None
        expected.append((phone, month, label, assign_split(label, month), True))
    scored_df = learning.learn_pay_type(spark, data_dir)
    assert_rows(
        scored_df.withColumn(
            "postpaid_probability", F.col("postpaid_probability").between(0, 1)
        ),
        expected,
    )


def test_pay_type_model_meets_auc_threshold_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scored_df = learning.learn_pay_type(spark, sample_dir, f"{tmp_path}/saved")
    auc = compute_roc_auc(
        scored_df.filter("split = 'test'")
        .selectExpr("pay_type = 'postpaid'", "postpaid_probability")
        .collect()
    )
    assert auc >= 0.75
    assert read_metrics_report(spark, tmp_path / "saved")["test_auc"] == pytest.approx(
        auc, abs=0.001
    )

    bills = [bill._asdict() for bill in read_rows(sample_dir, "bill_history")]
    relabelled_bills = [
        (
            bill | {"pay_type": "prepaid"}
            if (bill["issue_month"] or "") > "202109"
            else bill
        )
        for bill in bills
    ]
    rescored_df = learning.learn_pay_type(
        spark, write_data_dir(tmp_path, bill_history=relabelled_bills)
    )
    expected, actual = (
        {row[:2]: row.postpaid_probability for row in df.collect()}
        for df in (scored_df, rescored_df)
    )
    assert actual == pytest.approx(expected, abs=1e-6)


def test_lapse_labels_and_risk_scores(spark, data_dir):
    billed_phone_months = set(group_bills_by_phone_and_month(data_dir))
    latest_month = max((month for _, month in billed_phone_months), default=None)
    expected = []
    for phone, month in billed_phone_months:
        next_month = str(int(month) + (89 if month.endswith("12") else 1))
        lapsed = (
            None
            if month == latest_month
            else (phone, next_month) not in billed_phone_months
        )
        expected.append((phone, month, lapsed, assign_split(lapsed, month), True))
    assert_rows(
        learning.learn_lapse_score(spark, data_dir).withColumn(
            "risk", F.col("risk").between(0, 1)
        ),
        expected,
    )


def test_lapse_risk_on_held_out_months(spark, tmp_path):
    scored_df = learning.learn_lapse_score(
        spark, get_sample_dir("sf0.1"), str(tmp_path)
    )
    assert (
        compute_roc_auc(
            scored_df.filter("split = 'test'").select("lapsed", "risk").collect()
        )
        >= 0.68
    )
    assert read_metrics_report(spark, tmp_path)["score_psi"] >= 0


def test_predicts_ownership_probability_for_every_matched_record(spark, data_dir):
    expected = []
    for record in read_registered_records(spark, data_dir, SAMPLE_KEY).collect():
        assert not {"phone", "id_no", "insurance_no"} & record.asDict().keys()
        is_before_cutoff = (
            record.captured_at is not None and str(record.captured_at) < "2022-10-01"
        )
        split = (
            "unlabelled"
            if record.is_owner is None
            else "train" if is_before_cutoff else "test"
        )
        expected.append((record.record_id, split, True))
    scored_df = learning.learn_owner_match(spark, data_dir)
    assert_rows(
        scored_df.withColumn("probability", F.col("probability").between(0, 1)),
        expected,
    )


def test_ownership_model_meets_auc_threshold_and_reproduces_scores_after_reload(
    spark, tmp_path
):
    data_dir = get_sample_dir("sf0.1")
    scored_df = learning.learn_owner_match(spark, data_dir, str(tmp_path))
    labels = {
        record.record_id: record.is_owner
        for record in read_rows(data_dir, "person_records")
    }
    test_rows = scored_df.filter("split = 'test'").collect()
    assert (
        compute_roc_auc([(labels[row.record_id], row.probability) for row in test_rows])
        >= 0.9
    )

    features_df = build_ownership_features(
        read_registered_records(spark, data_dir, SAMPLE_KEY)
    )
    rescored_df = score(load_classifier(str(tmp_path)), features_df)
    assert_rows(
        rescored_df.select("record_id", "probability"),
        collect_rows(scored_df.drop("split")),
    )


def test_predicts_a_training_set_province_for_every_address(spark, data_dir):
    history = [
        row
        for row in read_rows(data_dir, "subscriber_history")
        if row.address is not None
    ]
    train_rows = [
        row
        for row in history
        if row.province is not None
        and is_month(row.import_month)
        and row.import_month <= "202106"
    ]
    predictions = learning.learn_province(spark, data_dir).collect()
    train_addresses = {row.address for row in train_rows}
    assert sorted(row[:2] for row in predictions) == sorted(
        {(row.address, row.address in train_addresses) for row in history}
    )
    assert {row.predicted_province for row in predictions} <= {
        row.province for row in train_rows
    }


def test_province_accuracy_on_unseen_addresses(spark, sample_dir, tmp_path):
    unseen_rows = (
        learning.learn_province(spark, sample_dir, str(tmp_path))
        .filter("not in_training")
        .collect()
    )
    predictions = {row.address: row.predicted_province for row in unseen_rows}
    history = read_rows(sample_dir, "subscriber_history")
    is_correct = [
        predictions[row.address] == row.province
        for row in history
        if row.province and row.address in predictions
    ]
    assert np.mean(is_correct) >= 0.8
    assert read_metrics_report(spark, tmp_path)[
        "unseen_address_accuracy"
    ] == pytest.approx(np.mean(is_correct))


def test_usage_means(spark, data_dir):
    def clipped_mean(values):
        finite_values = [
            value for value in values if value is not None and np.isfinite(value)
        ]
        return max(float(np.mean(finite_values or [0])), 0.0)

    expected = [
        (
            phone,
            *map(
                clipped_mean,
                zip(*((bill.ll_call, bill.ll_sms, bill.bill_total) for bill in bills)),
            ),
        )
        for phone, bills in group_rows(
            read_rows(data_dir, "bill_history"), lambda bill: bill.phone_number
        ).items()
    ]
    assert_rows(
        learning.learn_usage_segments(spark, data_dir)
        .filter("segment between 1 and 4")
        .drop("segment"),
        expected,
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_are_compact_and_saved_centroids_reproduce_assignments(
    spark, scale, tmp_path
):
    segmented_df = learning.learn_usage_segments(
        spark, get_sample_dir(scale), str(tmp_path)
    )
    rows = collect_rows(segmented_df)
    points = np.log1p([row[1:4] for row in rows])
    segments = np.array([row[4] - 1 for row in rows])
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.35 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert_rows(
        assign_segments(
            segmented_df.drop("segment"), load_centroids(spark, str(tmp_path))
        ),
        rows,
    )
