"""Check that a cached batch function processes each distinct text once across tasks, reruns and outages."""

import uuid
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from feedworks.frames import create_local_df
from feedworks.operators.enrichment import ServiceUnavailableError, CachedBatchFunction
from tests.support.compare import assert_rows


@pytest.fixture
def service(tmp_path):
    """Fake service that parses integers and logs calls to files. Batches containing 7 fail while ``down`` exists."""

    def parse_numbers(texts):
        if "7" in texts and (tmp_path / "down").exists():
            raise ConnectionError
        (tmp_path / f"{uuid.uuid4().hex}.call").write_text(" ".join(texts))
        return [None if text == "0" else int(text) for text in texts]

    return CachedBatchFunction(
        parse_numbers, "int", f"{tmp_path}/answers", batch_size=3
    )


def read_requested_texts(tmp_path):
    return sorted(
        text
        for call_log in tmp_path.glob("*.call")
        for text in call_log.read_text().split(" ")
    )


def test_rerun_uses_cache_even_with_different_default(spark, service, tmp_path):
    texts = ["1", "2", "#2", "#3", "#", "x", "0", "", None]
    df = create_local_df(spark, zip(texts * 5), "text string").repartition(5)

    def assert_enriched(default):
        values = [1, 2, 2, 3, default, default, None, None, None]
        outcomes = "direct direct repaired repaired default default direct skipped skipped".split()
        enriched_df = service.enrich(
            df, "text", repair=lambda text: F.ltrim(text, F.lit("#")), default=default
        )
        assert_rows(enriched_df, list(zip(texts, values, outcomes)) * 5)

    assert_enriched(default=-1)
    first_run_requests = read_requested_texts(tmp_path)
    assert_enriched(default=None)
    assert read_requested_texts(tmp_path) == first_run_requests


def test_outage_is_not_cached_and_rerun_requests_only_cache_misses(
    spark, service, tmp_path
):
    df = spark.range(0, 200, 1, 4).selectExpr("string(id % 20 + 1) as text")
    (tmp_path / "down").touch()
    with pytest.raises(ServiceUnavailableError, match="ConnectionError"):
        service.enrich(df, "text", default=-1)
    assert 0 < len(read_requested_texts(tmp_path)) < 20
    (tmp_path / "down").unlink()
    enriched_df = service.enrich(df, "text", default=-1)
    assert_rows(
        enriched_df, [(str(number), number, "direct") for number in range(1, 21)] * 10
    )
    assert read_requested_texts(tmp_path) == sorted(map(str, range(1, 21)))


def test_supports_nested_values_and_does_not_cache_wrong_length_results(
    spark, tmp_path
):
    def split_words(texts):
        return [{"words": text.split()} for text in texts]

    df = create_local_df(spark, [("a b",), ("c",)], "text string")
    service = CachedBatchFunction(
        split_words, "struct<words: array<string>>", str(tmp_path), callers=1
    )
    with pytest.raises(ServiceUnavailableError):
        replace(service, function=lambda texts: split_words(texts)[1:]).enrich(
            df, "text"
        )
    assert_rows(
        service.enrich(df, "text").select("value.words"), [(["a", "b"],), (["c"],)]
    )
