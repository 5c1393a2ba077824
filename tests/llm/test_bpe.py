import os
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from feedworks.frames import create_local_df
from feedworks.llm import queries
from feedworks.llm.bpe import Vocabulary, decode, encode, encode_and_decode
from tests.llm.support import documents, make_edge_case_rows, read_sample_rows, sha256


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def reference_token_ids(tokenizer, rows):
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [tuple(encoding.ids) for encoding in encodings]


def assert_matches_reference_tokenizer(spark, tokenizer, vocabulary, rows, **options):
    actual = (
        encode_and_decode(documents(spark, rows), vocabulary, **options)
        .toArrow()
        .to_pylist()
    )
    expected = [
        (doc_id, ids, text or "")
        for (doc_id, text), ids in zip(rows, reference_token_ids(tokenizer, rows))
    ]
    actual = Counter(
        (row["doc_id"], tuple(row["token_ids"]), row["decoded"]) for row in actual
    )
    assert [
        row[0] for row in (actual - Counter(expected)) + (Counter(expected) - actual)
    ] == []


def test_edge_case_rows_match_reference_tokenizer_and_round_trip(
    spark, tokenizer, vocabulary
):
    unicode_text = "".join(
        f"{chr(code)}'s " for code in [*range(0xD800), *range(0xE000, 0x20000)]
    )
    rows = [
        *make_edge_case_rows(),
        *[(1, "many words " * 4000)] * 2,
        (2, unicode_text),
        (3, "\n" * 1_200_001 + "x"),
    ]
    assert_matches_reference_tokenizer(spark, tokenizer, vocabulary, rows)


@pytest.mark.parametrize("leaf_characters", [7, 333])
def test_chunk_boundaries_do_not_affect_encoding(
    spark, tokenizer, vocabulary, leaf_characters
):
    rng = random.Random(leaf_characters)
    fragments = [
        "a",
        "the",
        " ",
        "\n",
        "'s",
        "'",
        "ll",
        "12",
        "!",
        "=-",
        "é",
        "漢",
        "😀",
        "\xa0",
        "<|endoftext|>",
        "<|end",
    ]
    texts = [
        "".join(rng.choice(fragments) * rng.choice([1, 1, 1, 2, 90]) for _ in range(60))
        for _ in range(40)
    ]
    texts += [fragment * 1001 for fragment in fragments]
    assert_matches_reference_tokenizer(
        spark,
        tokenizer,
        vocabulary,
        list(enumerate(texts)),
        leaf_characters=leaf_characters,
    )


def test_every_token_encodes_to_itself_so_merging_by_id_equals_merging_by_pair(
    tokenizer,
):
    for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items():
        assert [subtoken.id for subtoken in tokenizer.model.tokenize(token)] == [
            token_id
        ]


def test_decoding_arbitrary_ids_matches_reference_tokenizer(
    spark, tokenizer, vocabulary
):
    rng = random.Random(1)
    id_lists = [
        [
            rng.choice([rng.randrange(300), rng.randrange(50_300), 50_256])
            for _ in range(200)
        ],
        [],
    ]
    tokens_df = create_local_df(
        spark,
        enumerate([*id_lists, None, [None, -1, 64]]),
        "number int, token_ids array<int>",
    )
    expected = [
        *(tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "a",
    ]
    assert [
        row.decoded for row in sorted(decode(tokens_df, vocabulary).collect())
    ] == expected


def test_separate_encode_and_decode_match_combined_round_trip(spark, vocabulary):
    docs_df = documents(
        spark, [(1, "a short text"), (2, "a longer téxt " * 20), (3, None)]
    )
    decoded_df = decode(encode(docs_df, vocabulary, leaf_characters=50), vocabulary)
    assert sorted(decoded_df.collect()) == sorted(
        encode_and_decode(docs_df, vocabulary).collect()
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert decode(encode(documents(spark, []), vocabulary), vocabulary).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_report_matches_reference_tokenizer(spark, sample_dir, tokenizer):
    rows = read_sample_rows(sample_dir)
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(tokenizer.decode(ids, skip_special_tokens=False)),
        )
        for (doc_id, _), ids in zip(rows, reference_token_ids(tokenizer, rows))
    ]
    assert sorted(
        map(tuple, queries.token_digests(spark, sample_dir).collect())
    ) == sorted(expected)
