"""Compare the load queries with the row-by-row reference implementations."""

import math
from collections import Counter

from feedworks.plans import loading
from feedworks.plans.deliveries_sql import LEDGER_AUDIT
from feedworks.plans.logs_sql import FAILED_RANGES
from tests.support import plain_rules as rules
from tests.support.aes import token
from tests.support.compare import assert_rows
from tests.support.plain_loads import CLEANERS, accepted_rows, checked_lines, record
from tests.support.tables import group_rows, read_rows, run_sql

SUBSCRIBER_FEEDS = ("info_alpha", "info_beta", "info_gamma")
BILL_FEEDS = ("bill_beta", "bill_gamma")


def numbers(rows):
    return len({row["phone_number"] for row in rows})


def test_union_feeds(spark, data_dir):
    assert_rows(
        loading.union_feeds(spark, data_dir), accepted_rows(data_dir, *SUBSCRIBER_FEEDS)
    )


def test_subscriber_mix(spark, data_dir):
    groups = group_rows(
        accepted_rows(data_dir, *SUBSCRIBER_FEEDS),
        lambda row: (row["carrier"], row["sub_type"], row["pay_type"]),
    )
    expected = [
        (*key, len(rows), numbers(rows), sum(bool(row["idcard"]) for row in rows))
        for key, rows in groups.items()
    ]
    assert_rows(loading.subscriber_mix(spark, data_dir), expected)


def test_load_subscribers_beta(spark, data_dir):
    assert_rows(
        loading.load_subscribers_beta(spark, data_dir),
        accepted_rows(data_dir, "info_beta"),
    )


def test_custom_feed(spark, data_dir):
    expected = []
    for row in read_rows(data_dir, "person_records"):
        phone, name = rules.get_lookup_rules(data_dir).phone(row.phone)[1], rules.title(
            rules.scrub(row.fullname)
        )
        if phone and len(name or "") <= 60:
            initials = name and "".join(word[:1] for word in name.split(" "))
            expected.append((row.record_id, token(phone), name, initials, "COLLECTED"))
    assert_rows(loading.custom_feed(spark, data_dir), expected)


def test_run_configured_feeds(spark, data_dir):
    existing_rows = [
        record(**row._asdict(), target="telco_info", month=row.import_month)
        for row in read_rows(data_dir, "subscriber_history")
    ]
    existing_rows += [
        record(**row._asdict(), target="telco_bill", month=row.issue_month)
        for row in read_rows(data_dir, "bill_history")
    ]
    new_rows = accepted_rows(data_dir, *SUBSCRIBER_FEEDS, *BILL_FEEDS)
    expected = [
        (
            *key,
            sum(not row["feed"] for row in rows),
            sum(bool(row["feed"]) for row in rows),
            numbers(rows),
        )
        for key, rows in group_rows(
            existing_rows + new_rows,
            lambda row: (row["target"], row["carrier"], row["month"]),
        ).items()
    ]
    assert_rows(loading.run_configured_feeds(spark, data_dir), expected)


def test_quarantine_rejects(spark, data_dir):
    assert_rows(
        loading.quarantine_rejects(spark, data_dir),
        [row for row in checked_lines(data_dir) if row["reason"]],
    )


def test_replay_quarantine(spark, data_dir):
    expected = [
        retry
        | {
            "first_reason": original["reason"],
            "phone_number": None if retry["reason"] else retry["phone_number"],
        }
        for original, retry in zip(checked_lines(data_dir), checked_lines(data_dir, 2))
        if original["reason"]
    ]
    assert_rows(loading.replay_quarantine(spark, data_dir), expected)


def test_replay_failed_ranges(spark, data_dir):
    file_names = {
        file.file_id: file.file_name for file in read_rows(data_dir, "feed_files")
    }
    failed_ranges = group_rows(
        run_sql(data_dir, FAILED_RANGES).to_pylist(), lambda span: span["file_name"]
    )
    expected = [
        row
        for row in accepted_rows(data_dir, *CLEANERS, factor=2)
        if any(
            span["row_from"] <= row["row_no"] <= span["row_to"]
            for span in failed_ranges[file_names[row["file_id"]]]
        )
    ]
    assert_rows(loading.replay_failed_ranges(spark, data_dir), expected)


def test_withdraw_deliveries(spark, data_dir):
    incomplete_paths = {
        row["path"]
        for row in run_sql(data_dir, LEDGER_AUDIT).to_pylist()
        if row["state"] == "incomplete"
    }
    loaded_by_file = group_rows(
        accepted_rows(data_dir, *CLEANERS), lambda row: row["file_id"]
    )
    rejected_counts = Counter(
        row["file_id"] for row in checked_lines(data_dir) if row["reason"]
    )
    expected = []
    for file_id, feed, path, *_ in read_rows(data_dir, "feed_files"):
        if feed in CLEANERS:
            counts_before = len(loaded_by_file[file_id]), rejected_counts[file_id]
            counts_after = (
                (0, 0, 0)
                if path in incomplete_paths
                else (*counts_before, numbers(loaded_by_file[file_id]))
            )
            expected.append(
                (
                    file_id,
                    feed,
                    path,
                    path in incomplete_paths,
                    *counts_before,
                    *counts_after,
                )
            )
    assert_rows(loading.withdraw_deliveries(spark, data_dir), expected)


def test_merge_bill_corrections(spark, data_dir):
    def group_by_merge_key(rows):
        return group_rows(
            rows, lambda row: (row["carrier"], row["issue_month"], row["phone_number"])
        )

    def aggregate_bills(rows):
        totals = [
            row["bill_total"]
            for row in rows
            if row["bill_total"] is not None and math.isfinite(row["bill_total"])
        ]
        return len(rows), sum(totals) if totals else None

    arrival_by_file = {
        file.file_id: (file.landed_at, file.path)
        for file in read_rows(data_dir, "feed_files")
    }
    existing_bills = group_by_merge_key(
        row._asdict() for row in read_rows(data_dir, "bill_history")
    )
    expected = {
        key: (*key, "kept", None, *aggregate_bills(rows))
        for key, rows in existing_bills.items()
    }
    for key, rows in group_by_merge_key(accepted_rows(data_dir, *BILL_FEEDS)).items():
        _, latest_path = max(arrival_by_file[row["file_id"]] for row in rows)
        latest_rows = [
            row for row in rows if arrival_by_file[row["file_id"]][1] == latest_path
        ]
        expected[key] = (
            *key,
            "replaced" if key in existing_bills else "inserted",
            latest_path,
            *aggregate_bills(latest_rows),
        )
    assert_rows(loading.merge_bill_corrections(spark, data_dir), expected.values())
