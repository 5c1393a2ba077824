import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedworks.llm import queries
from feedworks.llm.arrays import lengths_to_offsets
from feedworks.llm.frames import document_key
from feedworks.llm.repeats import remove_duplicate_substrings
from feedworks.llm.suffix_sorting import sort_by_doubling, sort_by_grouping
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    sha256,
)


def reference_repeats(texts, window):
    """Return the removed spans and kept bytes of each text, in order, using a set of all previously seen windows."""
    seen, results = set(), []
    for text in texts:
        data, spans = (text or "").encode(), []
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        start + window,
                    )
                )
            seen.add(data[start : start + window])
        boundaries = [0, *(boundary for span in spans for boundary in span), len(data)]
        results.append(
            (
                spans,
                b"".join(
                    data[start:end]
                    for start, end in zip(boundaries[::2], boundaries[1::2])
                ),
            )
        )
    return results


def assert_matches_reference(spark, rows, window, **options):
    actual = remove_duplicate_substrings(documents(spark, rows), window, **options)
    actual = actual.withColumn(
        "order", F.struct(document_key(), F.hash("text"))
    ).collect()
    texts = dict(sorted({row.order: row.text for row in actual}.items()))
    expected = dict(zip(texts, reference_repeats(texts.values(), window)))
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        assert (list(map(tuple, row.removed)), row.kept) == expected[
            row.order
        ], row.doc_id
    return actual


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(
        st.one_of(st.text("ab", max_size=40).map(str.encode), st.binary(max_size=20)),
        max_size=6,
    )
)
def test_sort_by_grouping_sorts_suffixes_per_text(texts):
    offsets = lengths_to_offsets(list(map(len, texts)))
    expected = [
        offset + start
        for offset, text in zip(offsets, texts)
        for _, start in sorted((text[start:], start) for start in range(len(text)))
    ]
    assert (
        sort_by_grouping(np.frombuffer(b"".join(texts), np.uint8), offsets).tolist()
        == expected
    )


@settings(deadline=None, max_examples=200, database=None)
@given(st.lists(st.sampled_from([0, 1, 1, 1, 1, 2, 2, 3]), max_size=60))
def test_sort_by_doubling_sorts_zero_terminated_suffixes(tokens):
    tokens = [*tokens, 0]
    suffix_array = sort_by_doubling(np.array(tokens)).tolist()
    suffixes = [tokens[start : tokens.index(0, start)] for start in suffix_array]
    assert suffixes == sorted(suffixes)
    assert sorted(suffix_array) == [
        index for index, token in enumerate(tokens) if token
    ]


def test_removes_duplicates_at_minimum_length_and_keeps_shorter_ones(spark):
    passage = prose("passage", 200).replace("é", "e")
    rows = [
        (5, f"<{passage}>"),
        (6, f"[{passage[:100]}]"),
        (7, f"({passage[300:399]})"),
        (8, f"#{passage[500:560]}"),
        (9, f"{passage[560:620]}#"),
        (2, f"={passage[700:900]}="),
        (-3, "é" * 50 + "è"),
        (2000, "shifted " + prose("long", 45_000)),
        *make_edge_case_rows(),
    ]
    actual = assert_matches_reference(spark, rows, 100)
    removed_spans = {row.doc_id: list(map(tuple, row.removed)) for row in actual}
    assert [removed_spans[doc_id] for doc_id in (2, 5, 6, 7, 8, 9)] == [
        [],
        [(701, 901)],
        [(1, 101)],
        [],
        [],
        [],
    ]
    assert_extra_columns_preserved(actual)


@pytest.mark.parametrize(("window", "max_pieces"), [(3, 1), (17, 2)])
def test_skewed_anchors_are_repartitioned_without_data_loss(spark, window, max_pieces):
    rng = random.Random(window)
    words = ["a", "b", "ab", "é", "a common phrase"]
    rows = [
        (rng.randrange(250), "".join(rng.choices(words, k=rng.randrange(40))))
        for _ in range(300)
    ]
    assert_matches_reference(spark, rows, window, max_pieces=max_pieces)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_repeated_passages_query_matches_reference(spark, sample_dir):
    rows = sorted(read_sample_rows(sample_dir))
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            rows, reference_repeats([text for _, text in rows], 100)
        )
    ]
    assert (
        sorted(map(tuple, queries.repeated_passages(spark, sample_dir).collect()))
        == expected
    )


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(
        st.sampled_from(
            [b"\0", b"\0\0\0\0\0", b"\xff\xff\xff", b"abcabc", b"abcabd", b"q"]
        ),
        max_size=40,
    )
)
def test_sort_by_grouping_handles_long_common_prefixes(parts):
    text = b"".join(parts)
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    actual = sort_by_grouping(
        np.frombuffer(text * 2, np.uint8), lengths_to_offsets([len(text), 0, len(text)])
    )
    assert actual.tolist() == expected + [len(text) + start for start in expected]
