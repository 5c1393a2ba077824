"""Test exact statistics against NumPy and approximate statistics against their error bounds."""

import math
import random
from collections import Counter, defaultdict
from itertools import count

import numpy as np
import pytest

from feedworks.frames import create_local_df
from feedworks.operators.distribution import Distribution
from feedworks.operators.drift import compute_population_stability
from feedworks.operators.outliers import drop_outliers, flag_outliers
from feedworks.operators.profiling import find_frequent_values
from feedworks.operators.quantiles import MAX_CELL_VALUES, compute_exact_quantiles
from feedworks.plans import quality, statistics
from feedworks.plans.defaults import FIRST_HALF_YEAR, SECOND_HALF_YEAR
from feedworks.schemas import BILLS, MEASURES
from tests.support.compare import assert_rows
from tests.support.plain_rules import is_month
from tests.support.tables import group_rows, read_rows


def get_sorted_finite_values(rows, measure):
    values = np.array([getattr(row, measure) for row in rows], dtype=float)
    return np.sort(values[np.isfinite(values)])


def assert_rank_is_close(values, estimate, probability):
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def assert_count_is_close(estimate, true_count):
    assert abs(estimate - true_count) <= max(0.05 * true_count, 2)


@pytest.mark.parametrize("max_cell_values", [MAX_CELL_VALUES, 1])
def test_exact_quantiles_match_numpy_on_edge_cases(spark, max_cell_values):
    rng = random.Random(2)
    groups = {
        "wide": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(401)
        ],
        "narrow": [1e9 + rng.random() for _ in range(500)],
        "mostly zero": [0.0, -0.0] * 150
        + [5e-324, -5e-324, *(rng.gauss(0, 1) for _ in range(200))],
        "single": [7.0],
        None: [1.0, 2.0],
    }
    rows = [
        (key, value, weight)
        for key, values in groups.items()
        for value in values
        for weight in (1, 2)
    ]
    probabilities = [0, 0.01, 0.25, 1 / 3, 0.5, 0.99, 1]
    values_df = create_local_df(spark, rows, "key string, value double, weight long")
    results = compute_exact_quantiles(
        values_df, ["key"], probabilities, max_cell_values
    ).collect()
    assert {row.key: row.total for row in results} == {
        key: 3 * len(values) for key, values in groups.items()
    }
    for row in results:
        assert row.quantiles == pytest.approx(
            np.quantile(groups[row.key] * 3, probabilities), rel=1e-12, abs=0
        )


@pytest.mark.parametrize(
    ("widening", "kept"), [(1.5, [1, 2, 3, 4, None]), (0, [2, 3, 4, None])]
)
def test_outlier_bounds_respect_iqr_multiplier(spark, widening, kept):
    df = create_local_df(
        spark, [(size,) for size in (1, 2, 3, 4, 100, None)], "size long"
    )
    assert_rows(
        drop_outliers(flag_outliers(df, ["size"], widening=widening)),
        [(size,) for size in kept],
    )


@pytest.mark.parametrize(
    ("actual", "psi"),
    [((0, 1, 2, 3), 0), ((0, 0, 1, 3), 0.274653), ((0, 1, 9, 9), 4.257745)],
)
def test_psi_matches_hand_computed_values(spark, actual, psi):
    sample_dfs = (
        create_local_df(spark, [(size,) for size in sizes], "size long")
        for sizes in ((0, 1, 2, 3), actual)
    )
    assert compute_population_stability(
        *sample_dfs, ["size"], bins=2
    ).first().psi == pytest.approx(psi, abs=1e-6)


def test_constant_column_has_one_bin_and_no_density(spark):
    distribution = Distribution.of_columns(
        create_local_df(spark, [(3.0,)] * 4, "size double"), ["size"]
    )
    assert_rows(distribution.histogram(), [("size", 1, 2.5, 3.5, 4)])
    assert_rows(distribution.density(), [])


def test_kernel_density_is_exact_between_distant_clusters(spark):
    values = np.append(np.random.default_rng(1).normal(0, 1, 5000), [60.0, 60.0])
    df = create_local_df(spark, [(value,) for value in values], "size double")
    results = sorted(Distribution.of_columns(df, ["size"]).density().collect())
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    scaled_distances = (
        np.linspace(values.min(), values.max(), 200)[:, None] - values
    ) / bandwidth
    expected = np.exp(-(scaled_distances**2) / 2).mean(axis=1) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    assert [row.density for row in results] == pytest.approx(
        expected, rel=1e-9, abs=1e-300
    )


def test_trim_outliers_until_stable(spark, data_dir):
    expected = []
    for carrier, rows in group_rows(
        read_rows(data_dir, "bill_history"), lambda row: row.carrier
    ).items():
        values = get_sorted_finite_values(rows, "bill_total")
        for pass_no in count(1) if carrier is not None and len(values) else ():
            q1, q3 = np.quantile(values, [0.25, 0.75]).tolist()
            low = q1 - 1.5 * (q3 - q1)
            high = q3 + 1.5 * (q3 - q1)
            inliers = values[(values >= low) & (values <= high)]
            expected.append(
                (carrier, pass_no, len(values), low, high, len(values) - len(inliers))
            )
            if len(inliers) == len(values):
                break
            values = inliers
    assert_rows(statistics.trim_outliers_until_stable(spark, data_dir), expected)


def test_quantile_summary_approx(spark, data_dir):
    bills = group_rows(read_rows(data_dir, "bill_history"), lambda row: row.carrier)
    values = {
        (carrier, name): get_sorted_finite_values(rows, name)
        for carrier, rows in bills.items()
        for name in MEASURES
    }
    results = group_rows(
        statistics.quantile_summary_approx(spark, data_dir).collect(),
        lambda row: row[:2],
    )
    assert set(results) == {key for key in values if len(values[key])}
    for key, rows in results.items():
        assert sorted(row.percent for row in rows) == [1, 5, 10, 25, 50, 75, 90, 95, 99]
        for row in rows:
            assert row.value_count == len(values[key])
            assert_rank_is_close(values[key], row.estimate, row.percent / 100)


def test_psi_quantile_approx(spark, data_dir):
    bills = read_rows(data_dir, "bill_history")
    half_years = [
        [row for row in bills if row.issue_month in months]
        for months in (FIRST_HALF_YEAR, SECOND_HALF_YEAR)
    ]
    results = group_rows(
        sorted(statistics.psi_quantile_approx(spark, data_dir).collect()),
        lambda row: row.measure,
    )
    for measure in MEASURES:
        (expected, actual), bins = (
            get_sorted_finite_values(rows, measure) for rows in half_years
        ), results[measure]
        assert len(bins) == (10 if len(expected) and len(actual) else 0)
        if not bins:
            continue
        edges = [expected[0], *(row.upper_edge for row in bins)]
        assert [*(row.lower_edge for row in bins), expected[-1]] == edges
        for row in bins:
            assert_rank_is_close(expected, row.upper_edge, row.bin / 10)
        counts = [np.histogram(sample, edges)[0] for sample in (expected, actual)]
        assert [(row.expected_count, row.actual_count) for row in bins] == list(
            zip(*counts)
        )
        expected_share, actual_share = (
            np.where(n == 0, 0.0001, n / len(sample))
            for n, sample in zip(counts, (expected, actual))
        )
        assert bins[0].psi == pytest.approx(
            (
                (expected_share - actual_share) * np.log(expected_share / actual_share)
            ).sum()
        )


def test_profile_columns_approx(spark, data_dir):
    bills = read_rows(data_dir, "bill_history")
    results = quality.profile_columns_approx(spark, data_dir).collect()
    assert [row.column_name for row in results] == BILLS.columns
    for row in results:
        values = (getattr(bill, row.column_name) for bill in bills)
        non_missing = [
            value
            for value in values
            if value is not None
            and not (isinstance(value, float) and math.isnan(value))
        ]
        assert (row.total_row, row.count_nan) == (
            len(bills),
            len(bills) - len(non_missing),
        )
        assert 0 <= row.approx_unique <= len(non_missing)
        assert_count_is_close(row.approx_unique, len(set(non_missing)))


def test_distinct_subscribers_approx(spark, data_dir):
    phones_by_period = defaultdict(list)
    for bill in read_rows(data_dir, "bill_history"):
        if bill.carrier is not None and is_month(bill.issue_month):
            year = bill.issue_month[:4]
            month = int(bill.issue_month[4:])
            for period in (
                ("month", bill.issue_month),
                ("quarter", f"{year}Q{(month + 2) // 3}"),
                ("year", year),
            ):
                phones_by_period[bill.carrier, *period].append(bill.phone_number)
    results = quality.distinct_subscribers_approx(spark, data_dir).collect()
    assert {row[:3]: row.bills for row in results} == {
        key: len(phones) for key, phones in phones_by_period.items()
    }
    for row in results:
        assert_count_is_close(row.approx_numbers, len(set(phones_by_period[row[:3]])))


def test_frequent_identifiers_approx(spark, data_dir):
    history = read_rows(data_dir, "subscriber_history")
    results = group_rows(
        quality.frequent_identifiers_approx(spark, data_dir).collect(),
        lambda row: row.column_name,
    )
    for name in ("phone_number", "idcard", "fullname", "dob"):
        counts = Counter(
            str(getattr(row, name)) for row in history if getattr(row, name) is not None
        )
        total = counts.total()
        assert {value for value in counts if counts[value] >= 0.005 * total} <= {
            row.value for row in results[name]
        }
        for row in results[name]:
            assert row.column_total == total
            assert counts[row.value] >= 0.003 * total
            assert abs(row.approx_count - counts[row.value]) <= 0.002 * total


def test_frequent_values_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(400_000).selectExpr(
        "case when id % 200 = 0 then -1 when id % 350 = 1 then -2 else id end as n"
    )
    (result,) = find_frequent_values(df, ["n"], quality.FILLER_SHARE).collect()
    assert result.value == "-1"
    assert result.approx_count == pytest.approx(2000, abs=0.0003 * 400_000)
