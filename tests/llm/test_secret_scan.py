import random
import string

import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from feedworks.frames import create_local_df
from feedworks.llm.secret_scan import (
    DICTIONARY,
    find_candidates,
    fit,
    scan_secrets,
    score_candidates,
)
from tests.llm.support import documents, make_edge_case_rows

# All credentials in this file are synthetic test data.
FAKE_SECRET = "q8Zr4Tn1Wx7Kp2Lm9Vb3"


def make_labelled_findings(spark, seed, count):
    """Build labelled findings where each type of false positive differs from real secrets in one feature group."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        value = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(16, 40))
        )
        rows += [
            ("src/app.py", 'api_key = "', value, '"', True),
            (None, "token=", value, "", True),
            ("tests/login.py", 'api_key = "', value, '"', False),
            ("src/app.py", 'checksum = "', value, '"', False),
            (
                "src/app.py",
                'api_key = "',
                "".join(map(str.title, rng.sample(DICTIONARY, 5))),
                '"',
                False,
            ),
            ("src/app.py", 'api_key = "', value[:7], '"', False),
        ]
    rows += [(None, None, None, None, True), ("a", "", "value", None, None)] * bool(
        count
    )
    return create_local_df(
        spark,
        rows,
        "path string, before string, value string, after string, is_secret boolean",
    )


def files(spark, rows):
    return documents(spark, rows).withColumn(
        "source", F.when(F.col("doc_id") == 2, "tests/a.py")
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit(make_labelled_findings(spark, 1, 150))


def test_candidates_have_exact_offsets(spark):
    text = f'😀 é\0 token = "{FAKE_SECRET}", password=hunter22 and\n{FAKE_SECRET}== at https://example.org a_very_long_setting_name: 1'
    text += " Donaudampfschifffahrt " + "word " * 30_000 + FAKE_SECRET
    candidates = sorted(
        find_candidates(files(spark, [(1, text)])).collect(), key=lambda row: row.start
    )
    assert [row.value for row in candidates] == [
        FAKE_SECRET,
        "hunter22",
        f"{FAKE_SECRET}==",
        "a_very_long_setting_name",
        "1",
        FAKE_SECRET,
    ]
    for row in candidates:
        assert text.replace("\0", " ")[row.start - len(row.before) :].startswith(
            row.before + row.value + row.after
        )
        assert text[row.start : row.end] == row.value


def test_candidates_include_short_padded_and_special_character_values(spark):
    values_by_text = {
        f"password ={' ' * 300}abc": ["abc"],
        "pwd='a(b c' pwd=a(b)c)": ["a(b c", "a(b)c"],
        f"https://{FAKE_SECRET}:x@host {FAKE_SECRET}:{FAKE_SECRET}": [
            FAKE_SECRET,
            "x@host",
            FAKE_SECRET,
            FAKE_SECRET,
        ],
        'url="db://me:p@ss@host/a?b=1&key=2"': ["p@ss", "1", "2"],
    }
    candidates = (
        find_candidates(files(spark, enumerate(values_by_text)))
        .orderBy("doc_id", "start")
        .collect()
    )
    assert [row.value for row in candidates] == [
        value for values in values_by_text.values() for value in values
    ]


def test_compiled_trees_match_random_forest_predictions(spark, monkeypatch):
    prediction_dfs = []
    original_fit = RandomForestRegressor.fit

    def fit_and_capture_predictions(estimator, train_df):
        fitted_model = original_fit(estimator, train_df)
        prediction_dfs.append(fitted_model.transform(train_df))
        return fitted_model

    monkeypatch.setattr(RandomForestRegressor, "fit", fit_and_capture_predictions)
    trees = fit(make_labelled_findings(spark, 3, 40), trees=5).trees
    rows = (
        prediction_dfs[0]
        .selectExpr("prediction", f"({' + '.join(trees)}) / 5")
        .collect()
    )
    assert len(set(rows)) > 2 and all(
        compiled == pytest.approx(prediction) for prediction, compiled in rows
    )


def test_model_is_accurate_on_unseen_findings(spark, model):
    findings = (
        make_labelled_findings(spark, 2, 100)
        .dropna(subset="before")
        .withColumnRenamed("is_secret", "truth")
    )
    rows = score_candidates(
        findings.withColumn("characters", F.lit("in the way")), model
    ).collect()
    assert sum(row.is_secret == row.truth for row in rows) >= 0.97 * len(rows)
    assert all(0 <= row.score <= 1 and row.characters == "in the way" for row in rows)


def test_scan_returns_only_secrets_without_python_udfs(spark, model):
    line = f'api_key = "{FAKE_SECRET}"'
    rows = [
        (1, line),
        (1, line),
        (2, line),
        (None, line),
        (3, f'checksum = "{FAKE_SECRET}"'),
        *make_edge_case_rows(),
    ]
    secrets_df = scan_secrets(files(spark, rows), model)
    assert sorted(
        (row.doc_id or 0, row.start, row.value) for row in secrets_df.collect()
    ) == [(0, 11, FAKE_SECRET), (1, 11, FAKE_SECRET)]
    plan = secrets_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "UDF"))


def test_untrained_model_reports_every_candidate(spark, model):
    untrained_model = fit(make_labelled_findings(spark, 1, 0))
    assert [
        row.score
        for row in scan_secrets(
            files(spark, [(2, "checksum: abcdef")]), untrained_model
        ).collect()
    ] == [1.0]
    assert scan_secrets(files(spark, []), model).collect() == []
