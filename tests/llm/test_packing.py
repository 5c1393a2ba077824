"""Test packing against a chunk-by-chunk best-two-fit reference, and the fast encoder against `tokenizers`."""

import itertools
import random
import sys
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedworks.frames import create_local_df
from feedworks.llm.bpe import build_byte_decoder
from feedworks.llm.packing import (
    assemble_sequences,
    best_two_fit,
    tokenize_and_chunk,
    pack_chunks,
)
from feedworks.llm.queries import packed_sequences
from feedworks.llm.word_bpe import WordBpe
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_edge_case_rows,
    read_sample_rows,
)
from tests.support.tables import group_rows


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_str(WordBpe.load().definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode():
    return WordBpe.load().encoder()


def reference_packing(lengths, capacity):
    remaining, sequences = sorted(lengths, reverse=True), []
    while remaining:
        sequence = []
        for length in list(remaining):
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                remaining.remove(length)
        available_capacity = capacity - sum(sequence[:-1])
        pairs = [
            pair
            for pair in itertools.combinations(remaining, 2)
            if sequence[-1] < sum(pair) <= available_capacity
        ]
        if pairs:
            best_pair = max(pairs, key=lambda pair: (sum(pair), pair[1]))
            remaining = sorted(
                (Counter([*remaining, sequence.pop()]) - Counter(best_pair)).elements(),
                reverse=True,
            )
            sequence += best_pair
        sequences.append(sequence)
    return sequences


def planned_sequence_lengths(lengths, capacity):
    patterns = best_two_fit(np.bincount(lengths, minlength=capacity + 1))
    return [pattern.lengths for pattern in patterns for _ in range(pattern.sequences)]


def lengths_by_sequence(rows):
    """Return the chunk lengths in each sequence, asserting that the chunks are contiguous."""
    sequences = group_rows(
        sorted(rows, key=lambda row: (row.sequence_id, row.offset)),
        lambda row: row.sequence_id,
    )
    for chunks in sequences.values():
        assert [chunk.offset for chunk in chunks] == [
            0,
            *itertools.accumulate(chunk.length for chunk in chunks[:-1]),
        ]
    return [[chunk.length for chunk in chunks] for chunks in sequences.values()]


def test_replacing_smallest_chunk_with_a_pair_saves_a_sequence():
    assert planned_sequence_lengths([5, 4, 4, 3, 2, 2], 10) == [[5, 3, 2], [4, 4, 2]]


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12), min_size=1))
def test_histogram_plan_matches_reference_packing(histogram):
    lengths = list(Counter(histogram).elements())
    assert planned_sequence_lengths(lengths, 30) == reference_packing(lengths, 30)


def test_plan_for_billions_of_chunks_is_compact_and_near_optimal():
    lengths = np.arange(4097)
    histogram = (1e8 * np.exp(-((np.log(lengths + 1) - 6) ** 2))).astype(np.int64) * (
        lengths > 0
    )
    patterns = list(best_two_fit(histogram))
    assert len(patterns) < 3 * 4096
    assert (
        sum(pattern.sequences for pattern in patterns)
        < 1.001 * (histogram @ lengths) / 4096
    )


def test_chunks_get_planned_slots_regardless_of_partitioning_and_extra_columns(spark):
    rng = random.Random(3)
    lengths = [7 if i % 3 == 0 else rng.randint(1, 40) for i in range(300)]
    rows = [
        (i % 200 or None, length) for i, length in enumerate([*lengths, None, 0, 41])
    ]
    extra_columns = {
        name: F.lit(name)
        for name in [
            *CONFLICTING_COLUMN_NAMES.split(),
            "_row_0",
            "sequence_id",
            "offset",
        ]
    }
    packed = pack_chunks(
        create_local_df(spark, rows, "doc_id long, length long")
        .withColumns(extra_columns)
        .repartition(5),
        40,
    ).collect()
    assert lengths_by_sequence(
        row for row in packed if row.offset is not None
    ) == reference_packing(lengths, 40)
    assert {row.length for row in packed if row.sequence_id is None} == {None, 0, 41}
    assert all(
        row[name] == name for row in packed for name in CONFLICTING_COLUMN_NAMES.split()
    )


def test_sample_chunks_match_reference_tokenizer_and_pack_tightly(
    spark, sample_dir, library_ids
):
    expected = []
    for doc_id, text in read_sample_rows(sample_dir):
        ids = np.array([*library_ids(text), 1], "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), 4096)):
            chunk = ids[start : start + 4096]
            expected.append((doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk)))
    actual = packed_sequences(spark, sample_dir).collect()
    assert sorted(row[:5] for row in actual) == sorted(expected)
    sequence_lengths = list(map(sum, lengths_by_sequence(actual)))
    assert (
        max(sequence_lengths) <= 4096
        and len(sequence_lengths) <= sum(sequence_lengths) / 4096 + 2
    )


@pytest.mark.parametrize(
    "rows",
    [[*make_edge_case_rows(), (1, "a " * 63), (2, "a " * 64)], []],
    ids=["odd", "empty"],
)
def test_sequences_contain_every_token_exactly_once(spark, library_ids, rows):
    actual = Counter()
    for sequence in assemble_sequences(
        pack_chunks(
            tokenize_and_chunk(documents(spark, rows), WordBpe.load().encoder, 1, 64),
            64,
        )
    ).collect():
        tokens = np.frombuffer(sequence.tokens, "<u4")
        assert len(tokens) <= 64
        actual.update(
            zip(
                sequence.doc_ids,
                map(tuple, np.split(tokens, sequence.offsets[1:])),
                strict=True,
            )
        )
    expected_chunks = (
        (doc_id, chunk)
        for doc_id, text in rows
        for chunk in itertools.batched([*library_ids(text), 1], 64)
    )
    assert actual == Counter(expected_chunks)


def test_vocabulary_and_unicode_characters_match_reference_tokenizer(
    encode, library_ids
):
    vocabulary = Tokenizer.from_str(WordBpe.load().definition).get_vocab()
    byte_decoder = build_byte_decoder()
    tokens = (
        token.removesuffix("</w>").translate(byte_decoder).encode("latin-1")
        for token in vocabulary
    )
    words = [token.decode(errors="ignore") for token in tokens]
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 97),
    ]
    texts = [
        " ".join(sorted(words)),
        " ".join(map("".join, itertools.batched(sorted(words, key=len), 2))),
    ]
    texts += [" ".join(f"E{chr(code)}{chr(code)}." for code in code_points)]
    assert encode(pa.array(texts)).to_pylist() == list(map(library_ids, texts))


TEXT_FRAGMENTS = [
    "it",
    "'s",
    "'",
    "'LL",
    " ",
    "\n",
    "\x1c",
    "\xa0",
    "e",
    "́",
    "İ",
    "Σ",
    "ᄒ",
    "ᅡ",
    "ᆫ",
    "하",
    "42",
    "²",
    "?!",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>", "</w>"]) | st.text(max_size=3)
).map("".join)


@settings(max_examples=500, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1))
def test_edge_case_texts_match_reference_tokenizer(encode, library_ids, texts):
    assert encode(pa.array(texts)).to_pylist() == list(map(library_ids, texts))
