"""Test the operators that split hot keys and large groups, with thresholds lowered so small inputs trigger them."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedworks.frames import create_local_df, broadcast_or_checkpoint
from feedworks.operators.components import connected_components
from feedworks.operators.joins import null_safe_join, lookup_join, salted_join
from feedworks.operators.profiling import find_conflicting_rows
from feedworks.operators.ranges import RowRanges
from feedworks.operators.ranking import paginate, with_row_number
from feedworks.operators.registrations import (
    PRECEDENCE_COLUMNS,
    get_current_registrations,
)
from feedworks.operators.similar_names import (
    MAX_SMALL_BLOCK,
    with_key_signatures,
    find_similar_key_pairs,
)
from feedworks.operators.verification import verify_records
from feedworks.plans.inputs import read_gazetteer
from feedworks.session import using_settings
from tests.support.compare import (
    assert_rows,
    get_final_plan,
    collect_rows,
    count_shuffled_rows,
)
from tests.support.plain_rules import levenshtein_distance
from tests.support.tables import group_rows, read_rows

NUM_ROWS = 24_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0 and a sixth have a null key."""
    key_expr = (
        "case when id % 3 = 0 then 0 when id % 6 != 1 then id % 997 + 1 end as key"
    )
    return spark.range(0, NUM_ROWS, 1, 16).selectExpr("id", key_expr)


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with using_settings(spark, settings):
        yield


def count_tasks_with_hot_key(df):
    return len(
        {
            row.task
            for row in df.select("key", F.spark_partition_id().alias("task")).collect()
            if row.key == 0
        }
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_and_lookup_joins_match_plain_join(spark, skewed, how):
    lookup_df = spark.range(1000).selectExpr("id div 2 as key", "id as found")
    expected = collect_rows(skewed.join(lookup_df, "key", how))
    assert_rows(salted_join(skewed, lookup_df, ["key"], how), expected)
    assert_rows(
        salted_join(skewed, lookup_df, ["key"], how, filter_first=True), expected
    )
    assert_rows(lookup_join(skewed, lookup_df, ["key"], how), expected)


def test_aggregated_lookup_is_not_filtered_or_reshuffled_without_hot_keys(spark):
    df = spark.range(1000).selectExpr("string(id) as key")
    lookup_df = spark.range(2000).groupBy(F.expr("string(id) as key")).count()
    assert (
        count_shuffled_rows(
            salted_join(df, lookup_df, ["key"], "left", filter_first=True)
        )
        == 1000 + 2000
    )


def test_salted_join_rejects_mismatched_key_types(spark, skewed):
    with pytest.raises(ValueError, match="same key types"):
        salted_join(skewed, spark.range(3).selectExpr("int(id) as key"), ["key"])


def test_lookup_join_is_salted_when_lookup_exceeds_max_bytes(spark, skewed):
    def get_join_plan(text_length):
        lookup_df = spark.range(100).selectExpr(
            "id as key", f"repeat('x', {text_length}) as text"
        )
        return get_final_plan(lookup_join(skewed, lookup_df, ["key"], max_bytes=10_000))

    assert "_salt" not in get_join_plan(10)
    assert "_salt" in get_join_plan(100)


def test_non_broadcast_lookup_join_spreads_hot_key_across_partitions(
    spark, skewed, as_if_large
):
    joined_df = lookup_join(skewed, spark.range(1000).selectExpr("id as key"), ["key"])
    assert "Broadcast" not in get_final_plan(joined_df)
    assert count_tasks_with_hot_key(joined_df) >= 4


def test_underestimated_left_side_is_not_broadcast_when_lookup_is_large(spark):
    df = spark.range(4).selectExpr("explode(sequence(1L, 5000L)) as key")
    joined_df = lookup_join(
        df, spark.range(10_000).selectExpr("id as key"), ["key"], max_bytes=10_000
    )
    assert "Broadcast" not in get_final_plan(joined_df)
    assert_rows(joined_df, 4 * [(key,) for key in range(1, 5001)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_over_max_bytes_is_not_broadcast_despite_low_size_estimate(
    spark, skewed, how
):
    lookup_df = spark.range(1).selectExpr("explode(sequence(1L, 5000L)) as key")
    assert "Broadcast" not in get_final_plan(
        lookup_join(skewed, lookup_df, ["key"], how, max_bytes=10_000)
    )


def test_aggregate_is_broadcast_only_within_row_limit(skewed, as_if_large):
    counts_df = skewed.groupBy("key").count()
    broadcast_join_df, shuffle_join_df = (
        null_safe_join(skewed, broadcast_or_checkpoint(counts_df, max_rows), ["key"])
        for max_rows in (999, 998)
    )
    assert "Broadcast" in get_final_plan(broadcast_join_df)
    assert "Broadcast" not in get_final_plan(shuffle_join_df)
    assert_rows(shuffle_join_df, collect_rows(broadcast_join_df))
    assert shuffle_join_df.count() == NUM_ROWS


def test_sliced_row_numbers_match_window_function_and_split_hot_key(
    skewed, as_if_large
):
    window = Window.partitionBy("key")
    expected_df = skewed.select(
        "*",
        F.row_number().over(window.orderBy(F.desc("id"))),
        F.count("*").over(window),
    )
    numbered_df = with_row_number(
        skewed, ["key"], [F.desc("id")], "place", size="size", slices=16
    )
    assert_rows(numbered_df, collect_rows(expected_df))
    assert count_tasks_with_hot_key(numbered_df.filter("place > 0")) >= 4


def test_conflicting_rows_are_numbered_correctly_for_hot_keys(skewed):
    df = skewed.selectExpr("key", "nullif(id % 5000, 0) as detail")
    expected = []
    for key, rows in group_rows(set(collect_rows(df)), lambda row: row[0]).items():
        details = sorted(
            (detail for _, detail in rows), key=lambda detail: (detail is None, detail)
        )
        if key is not None and len(details) > 1:
            expected += [
                (key, row_number, detail, len(details))
                for row_number, detail in enumerate(details, start=1)
            ]
    assert_rows(find_conflicting_rows(df, "key"), expected)


@pytest.mark.parametrize(
    ("offset", "limit"),
    [(0, 0), (5, 10), (NUM_ROWS - 3, -1), (NUM_ROWS - 3, 10**6), (10**6, 5)],
)
def test_paginate_applies_offset_and_limit(skewed, offset, limit):
    keys = sorted(
        (row.key for row in skewed.collect()), key=lambda key: (key is None, key)
    )
    expected = list(enumerate(keys, start=1))[offset:][: None if limit == -1 else limit]
    assert_rows(paginate(skewed.select("key"), ["key"], offset, limit), expected)


def test_overlapping_ranges_select_each_row_once(spark):
    rng = random.Random(3)
    intervals = [
        (rng.choice("ab"), start, start + rng.randrange(-5, 90))
        for start in rng.choices(range(4000), k=90)
    ]
    intervals += [("a", 3900, 10**17), ("c", 0, 10)]
    rows = [(name, row_no) for name in "abd" for row_no in [*range(4200), 10**15]]
    ranges = RowRanges(
        create_local_df(spark, intervals, "name string, row_from long, row_to long"),
        "name",
    )
    expected = [
        row
        for row in rows
        if any(
            row[0] == name and low <= row[1] <= high for name, low, high in intervals
        )
    ]
    assert_rows(
        ranges.select(create_local_df(spark, rows, "name string, row_no long")),
        expected,
    )


@pytest.mark.parametrize("bounds", [{}, {"max_broadcast_bytes": 800}])
def test_connected_components_of_chains_stars_and_pairs(spark, bounds):
    nodes = random.Random(5).sample(range(10**6), 500)
    chain = nodes[:200]
    star = nodes[200:480]
    pairs = nodes[480:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(pairs[::2], pairs[1::2]),
    ]
    labels_df = connected_components(
        create_local_df(spark, edges * 2, "a long, b long"), **bounds
    )
    rows_by_component = group_rows(labels_df.collect(), lambda row: row.component)
    assert sorted(
        sorted(row.node for row in rows) for rows in rows_by_component.values()
    ) == sorted(map(sorted, [chain, star, *zip(pairs[::2], pairs[1::2])]))


@pytest.mark.parametrize("max_small_block", [1, MAX_SMALL_BLOCK])
def test_similar_key_pairs_are_exactly_those_within_edit_distance_two(
    spark, max_small_block
):
    rng = random.Random(11)
    keys = {
        "".join(rng.choices("abc", k=length))
        for length in (1, 2, 3, 5, 46, 48, 49, 70)
        for _ in range(2)
    }
    for _ in range(110):
        key = rng.choice(sorted(keys))
        index = rng.randrange(len(key))
        keys.add(
            key[:index] + rng.choice(["", "a", "ê"]) + key[index + rng.randrange(2) :]
            or "a"
        )
    distances = (
        (key_a, key_b, levenshtein_distance(key_a, key_b))
        for key_a, key_b in combinations(sorted(keys), 2)
    )
    df = create_local_df(spark, [(1, key) for key in keys], "block int, key string")
    pairs_df = find_similar_key_pairs(df, ["block"], max_small_block)
    assert_rows(
        pairs_df.select("key_a", "key_b", "distance"),
        [pair for pair in distances if pair[2] <= 2],
    )


@pytest.mark.parametrize("max_small_block", [1, 4, 5])
def test_small_and_large_blocks_handle_null_empty_and_duplicate_keys_consistently(
    spark, max_small_block
):
    keys_by_block = {
        1: ["an", "an", "anh", "", None],
        2: ["an", "an", "ban", "", "phuong"],
        3: ["an"],
        None: ["an", "anh"],
    }
    df = create_local_df(
        spark,
        [(block, key) for block in keys_by_block for key in keys_by_block[block]],
        "block int, key string",
    )
    expected = [
        (1, "", "an", 2),
        (1, "an", "anh", 1),
        (2, "", "an", 2),
        (2, "an", "ban", 1),
    ]
    assert_rows(find_similar_key_pairs(df, ["block"], max_small_block), expected)


def test_long_keys_with_common_prefix_spread_across_signatures_without_missing_pairs(
    spark, as_if_large
):
    rng = random.Random(12)
    keys = [
        "congtytrachnhiemhuuhanmotthanhvien" + "".join(rng.choices("abcdefgh", k=16))
        for _ in range(2000)
    ]
    expected_pairs = [
        (key, key[:index] + "z" + key[index + 1 : -1])
        for index, key in enumerate(keys[:48])
    ]
    df = create_local_df(
        spark,
        [(1, key) for key in keys + [key for _, key in expected_pairs]],
        "block int, key string",
    )
    key_counts_df = (
        with_key_signatures(df, ["block"])
        .groupBy("signature")
        .agg(F.count_distinct("key").alias("keys"))
    )
    assert key_counts_df.agg(F.max("keys")).first()[0] <= 50**2 / 16
    assert_rows(
        find_similar_key_pairs(df, ["block"]).select("key_a", "key_b"), expected_pairs
    )


def test_addresses_in_one_province_spread_across_partitions_without_broadcast(
    spark, sample_dir, as_if_large
):
    place = read_rows(sample_dir, "gazetteer")[0]
    address_col = F.when(
        F.col("id") % 2 == 0, f"{place.ward}, {place.district}, {place.province}"
    )
    split_df = read_gazetteer(spark, sample_dir).split(
        spark.range(0, 4000, 1, 4), address_col, "parts"
    )
    rows = split_df.select("parts.ward", F.spark_partition_id().alias("task")).collect()
    assert Counter(row.ward for row in rows) == {place.ward: 2000, None: 2000}
    assert max(Counter(row.task for row in rows).values()) < 1000


@pytest.fixture
def verify(spark, sample_dir, lookups, cipher):
    """Return a function that verifies synthetic records for ``phones`` against a history of ``registered_phones``."""

    def run_verification(phones, registered_phones):
        records_df = create_local_df(
            spark, enumerate(phones), "record_id long, phone string"
        )
        records_df = records_df.withColumns(
            dict.fromkeys(["id_no", "birth_date", "fullname", "address"], F.lit("An"))
        )
        history_df = create_local_df(
            spark, zip(registered_phones), "phone string"
        ).withColumns(
            dict.fromkeys(PRECEDENCE_COLUMNS, F.lit("An"))
            | {
                "phone_number": cipher.tokenize("phone"),
                "import_month": F.lit("202101"),
                "dob": F.expr("date(null)"),
            }
        )
        gazetteer = read_gazetteer(spark, sample_dir)
        return verify_records(
            records_df,
            get_current_registrations(history_df),
            lookups.prefixes,
            gazetteer,
            cipher,
        )

    return run_verification


def test_null_and_duplicate_phones_yield_one_result_per_record(verify):
    result_df = verify([None, "", "b", "a", "a"], [None, "", "a", "a", "c"]).select(
        "status", "name_match"
    )
    assert_rows(
        result_df,
        [*[("no_number", None)] * 2, ("unregistered", None), *[("checked", True)] * 2],
    )
    assert_rows(verify(["a"], []).select("status"), [("unregistered",)])
    assert_rows(verify([], ["a"]), [])


def test_unmatched_registrations_are_shuffled_once_despite_hot_key(verify):
    phones = ["a"] * 100
    unmatched_phones = [f"other{i}" for i in range(1000)]
    assert count_shuffled_rows(
        verify(phones, ["a", *unmatched_phones])
    ) - count_shuffled_rows(verify(phones, ["a"])) == len(unmatched_phones)


def test_hot_key_registration_is_looked_up_once_per_task(verify):
    small_shuffle_count, large_shuffle_count = (
        count_shuffled_rows(verify(["a"] * num_records, ["a"]))
        for num_records in (100, 1100)
    )
    assert large_shuffle_count - small_shuffle_count == 1000
