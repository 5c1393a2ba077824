"""Test the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from feedworks.frames import broadcast_or_checkpoint
from feedworks.loads.carriers import FILE_FEEDS
from feedworks.loads.checking import Checker, accepted
from feedworks.loads.layouts import with_layout
from feedworks.operators.similar_names import find_similar_key_pairs
from feedworks.plans import (
    history,
    loading,
    logs,
    matching,
    protection,
    standardization,
    statistics,
    storage,
)
from feedworks.plans.index import get_builtin_queries
from feedworks.sources.deliveries import StoredLines
from tests.support.compare import get_final_plan, count_shuffled_rows

SINGLE_SCAN_QUERIES = [
    *(
        query
        for query in get_builtin_queries().values()
        if query.__module__ == standardization.__name__
    ),
    logs.scan_run_log,
    logs.extract_load_errors,
    protection.encrypt_columns,
    protection.decrypt_columns,
]


def get_scanned_columns(plan):
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)", plan)
    ]


@pytest.mark.parametrize("query", SINGLE_SCAN_QUERIES)
def test_row_level_queries_avoid_shuffles_and_python_udfs(spark, sample_dir, query):
    assert not re.search(
        "Exchange|Python|Arrow", get_final_plan(query(spark, sample_dir))
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (history.subscriber_versions, 2),
        (history.bills_with_registration, 3),
        (storage.page_rows, 0),
    ],
)
def test_shuffle_count(spark, sample_dir, query, shuffles):
    assert get_final_plan(query(spark, sample_dir)).count("Exchange") == shuffles


def test_keys_in_small_blocks_are_shuffled_once(spark):
    df = spark.range(1000).selectExpr(
        "id div 20 as block", "left(md5(string(id div 2)), 12) || id % 2 as key"
    )
    pairs_df = find_similar_key_pairs(df, ["block"])
    assert len(pairs_df.collect()) == 500
    assert count_shuffled_rows(pairs_df) == 1000 + 500


@pytest.mark.parametrize(
    "query",
    [loading.subscriber_mix, matching.verify_identity, standardization.standardize_ids],
)
def test_generated_methods_stay_below_jit_size_limit(spark, sample_dir, query, capsys):
    result_df = query(spark, sample_dir)
    result_df.collect()
    result_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_scans_prune_unused_columns(spark, sample_dir):
    assert get_scanned_columns(
        get_final_plan(standardization.standardize_phones(spark, sample_dir))
    ) == [["record_id", "phone"]]
    assert get_scanned_columns(
        get_final_plan(matching.resolve_province(spark, sample_dir))
    ) == [["record_id", "address"]]


def test_verification_prunes_unused_tie_breaker_columns(spark, sample_dir):
    plan = get_final_plan(matching.verify_identity(spark, sample_dir))
    scans = [
        scan
        for scan in re.findall(r"FileScan parquet \[(.*?)\]", plan)
        if "import_month" in scan
    ]
    assert scans
    assert not re.search("province|pay_type", "".join(scans))


def test_quantile_bounds_are_pushed_down_to_scan(spark, sample_dir):
    plan = get_final_plan(statistics.filter_quantile_band(spark, sample_dir))
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(bill_total", plan)
    assert "Exchange" not in plan


@pytest.mark.parametrize("feed", FILE_FEEDS, ids=lambda feed: feed.name)
def test_feed_validation_runs_in_one_stage_with_one_python_eval(
    spark, sample_dir, lookups, cipher, feed
):
    source = StoredLines.read(spark, sample_dir)
    files_df = broadcast_or_checkpoint(
        with_layout(source.listing.filter(F.col("feed") == feed.name), feed)
    )
    plan = get_final_plan(
        accepted(
            Checker(feed, lookups, cipher).check_lines(
                source.rows.join(files_df, "file_id")
            )
        )
    )
    assert "ShuffleQueryStage" not in plan
    assert plan.count("EvalPython") == 1


def test_report_without_provinces_skips_province_resolution(spark, sample_dir):
    assert "Python" not in get_final_plan(
        get_builtin_queries()["subscriber_mix"](spark, sample_dir)
    )
