"""Byte-level BPE encoding and decoding, with long texts encoded in parallel by tree concatenation.

A long text is recursively halved at arbitrary character positions, and the resulting leaves are encoded in separate
tasks. Tokens near a split point can be wrong, so adjacent halves are merged by re-encoding a window around the split.
The window grows until both of its ends match the existing tokens, and then replaces the tokens it covers. The result
is identical to encoding the unsplit text: word boundaries depend only on nearby characters, and within a word a token
sequence is correct if every adjacent pair of tokens is.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.llm.arrays import (
    get_bytes_and_offsets,
    list_array,
    lengths_to_offsets,
    struct_array,
)
from feedworks.llm.frames import make_batch_udf, make_text_udf, sanitize_text

LEAF_CHARACTERS = 16_384

# Pre-tokenization regex for byte-level tokenizers. Consuming whitespace in fixed-size chunks does not change the
# matches, but keeps the regex engine's stack small on very long whitespace runs.
_WORD_PATTERN = r"""'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|(?:\s{256})*\s+(?!\S)|\s+"""
# A split point or window edge only affects word boundaries within this many bytes, plus the length of a special token.
_BOUNDARY_WINDOW = 20


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by token ID, and a mapping from special token text to ID."""

    tokens: pa.Array
    special: dict[str, int]

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Read a byte-level BPE file of the ``tokenizers`` library, by default ``$TOKENIZER_DIR/byte_bpe_50k.json``.

        It is read where the job is submitted and travels with the tasks. Its truncation and padding are not used.
        """
        spec = json.loads(
            Path(
                path or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
            ).read_bytes()
        )
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        unsupported = [
            spec["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
        ]
        unsupported += [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ]
        unsupported += [
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ]
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or "merges" not in model
            or any(unsupported)
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        merge_ids = [
            model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
        ]
        if merge_ids != sorted(set(merge_ids)):
            raise ValueError("token ids must ascend in the order of the merges")
        special = {token["content"]: token["id"] for token in added_tokens}
        byte_decoder = build_byte_decoder()
        by_id = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in model["vocab"].items()
        }
        by_id |= {token_id: token.encode() for token, token_id in special.items()}
        return cls(
            pa.array([by_id.get(token_id, b"") for token_id in range(max(by_id) + 1)]),
            special,
        )

    def texts_of(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to text."""
        ids = id_lists.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.tokens))), ids, None
        )
        data, offsets = get_bytes_and_offsets(
            self.tokens.take(valid_ids).fill_null(b"")
        )
        text_offsets = offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        return pa.array(
            [
                chunk.tobytes().decode(errors="replace")
                for chunk in np.split(data, text_offsets[1:-1])
            ]
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, leaf_characters: int = LEAF_CHARACTERS
) -> DataFrame:
    """Tokenize ``docs``, returning one ``doc_id, token_ids`` row per input row, even for null IDs or duplicate rows.

    Special tokens in the text are encoded as their IDs; none are added. Null and empty texts produce no tokens. Texts
    of up to ``leaf_characters`` form a single leaf and are encoded without a shuffle; the leaf size does not affect
    the result. Other columns are ignored, and empty input returns no rows.
    """
    return _encode(
        docs,
        vocabulary,
        leaf_characters,
        lambda ids: struct_array(token_ids=ids),
        "token_ids array<int>",
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the text of ``token_ids``, including special tokens.

    Unknown and null IDs are skipped, a null list decodes to an empty string, and invalid UTF-8 bytes become
    replacement characters.
    """
    return df.withColumn(
        "decoded",
        make_batch_udf(df.sparkSession, vocabulary.texts_of, "string")("token_ids"),
    )


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, leaf_characters: int = LEAF_CHARACTERS
) -> DataFrame:
    """Run :func:`encode` followed by :func:`decode`, using one Python worker per task instead of two."""

    def add_decoded_text(ids: pa.Array) -> pa.Array:
        return struct_array(token_ids=ids, decoded=vocabulary.texts_of(ids))

    return _encode(
        docs,
        vocabulary,
        leaf_characters,
        add_decoded_text,
        "token_ids array<int>, decoded string",
    )


def _encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    leaf_characters: int,
    finalize: Callable[[pa.Array], pa.Array],
    schema: str,
) -> DataFrame:
    """Return ``doc_id`` and the ``schema`` columns that ``finalize`` builds from each full text's token IDs."""
    if leaf_characters < 1:
        raise ValueError("a leaf has at least one character")
    encoder = _Encoder(vocabulary)
    spark = docs.sparkSession
    encode_text_udf = make_text_udf(
        spark, lambda texts: finalize(encoder.encode_leaves(texts)), schema
    )
    encode_leaves_udf = make_text_udf(spark, encoder.encode_leaves, "array<int>")
    join_leaves_udf = make_batch_udf(
        spark, lambda trees: finalize(encoder.join_leaves(trees)), schema
    )
    texts_df = docs.select("doc_id", sanitize_text().alias("text"))
    is_long = F.length("text") > leaf_characters

    tree_depth = F.ceil(F.log2(F.length("text") / leaf_characters))
    leaf_pattern = F.format_string(
        "(?s).{1,%d}+", F.ceil(F.length("text") / F.pow(2, tree_depth))
    )
    leaf_cols = F.posexplode(F.regexp_extract_all("text", leaf_pattern, 0)).alias(
        "place", "leaf"
    )
    leaves_df = (
        texts_df.filter(is_long)
        .withColumn("digest", F.md5("text"))
        .select("doc_id", "digest", leaf_cols)
    )
    # This shuffle distributes the leaves across tasks. It also deduplicates repeated rows, which are restored below.
    deduped_df = leaves_df.groupBy(*leaves_df.columns).agg(
        F.count("*").cast("int").alias("copies")
    )
    leaves_by_doc = deduped_df.withColumn("ids", encode_leaves_udf("leaf")).groupBy(
        "doc_id", "digest", "copies"
    )
    trees_df = leaves_by_doc.agg(
        F.sort_array(F.collect_list(F.struct("place", "ids"))).ids.alias("leaves")
    )
    merged_df = trees_df.withColumn("result", join_leaves_udf("leaves"))
    long_df = merged_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).select("doc_id", "result")
    short_df = texts_df.filter(~is_long).select(
        "doc_id", encode_text_udf("text").alias("result")
    )
    return short_df.unionByName(long_df).select("doc_id", "result.*")


def build_byte_decoder() -> dict[int, int]:
    """Map a vocabulary file's placeholder code points to bytes. Visible Latin-1 characters need no mapping."""
    escaped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(escaped_bytes, start=256))


class _Encoder:
    """Encodes leaves and concatenates their tokens. The merge table is built lazily in each task."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.reach = _BOUNDARY_WINDOW + max(
            (len(token.encode()) for token in vocabulary.special), default=0
        )
        self.merges = self.starts_character = None

    def _prepare(self) -> None:
        if self.merges is None:
            tokens = self.vocabulary.tokens.to_pylist()
            special = self.vocabulary.special
            special_ids = set(special.values())
            ranks = {
                token: token_id
                for token_id, token in enumerate(tokens)
                if token and token_id not in special_ids
            }
            self.merges = tiktoken.Encoding(
                "", pat_str=_WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special
            )
            self.starts_character = [not b"\x80" <= token < b"\xc0" for token in tokens]

    def encode_leaves(self, texts: pa.Array) -> pa.Array:
        self._prepare()
        return _to_list_array([self._encode(text) for text in texts.to_pylist()])

    def join_leaves(self, trees: pa.Array) -> pa.Array:
        self._prepare()
        return _to_list_array(
            [
                self._join_tree([leaf.values.to_numpy() for leaf in leaves])
                for leaves in trees
            ]
        )

    def _encode(self, text: str) -> np.ndarray:
        return self.merges.encode_to_numpy(text, allowed_special="all").view(np.int32)

    def _join_tree(self, leaves: list[np.ndarray]) -> np.ndarray:
        if len(leaves) == 1:
            return leaves[0]
        mid = len(leaves) // 2
        return self._join(self._join_tree(leaves[:mid]), self._join_tree(leaves[mid:]))

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Concatenate the tokens of two adjacent texts, re-encoding a window around the boundary.

        The window doubles until the outer half of each side is unchanged by re-encoding.
        """
        margin = self.reach + 1
        while True:
            start = max(len(left) - 2 * margin, 0)
            end = min(2 * margin, len(right))
            while not self.starts_character[left[start]]:
                start -= 1
            while end < len(right) and not self.starts_character[right[end]]:
                end += 1
            window = self._encode(
                self.merges.decode([*left[start:].tolist(), *right[:end].tolist()])
            )
            left_matches = start == 0 or np.array_equal(
                window[:margin], left[start : start + margin]
            )
            right_matches = end == len(right) or np.array_equal(
                window[-margin:], right[end - margin : end]
            )
            if left_matches and right_matches:
                return np.concatenate([left[:start], window, right[end:]])
            margin *= 2


def _to_list_array(token_ids: list[np.ndarray]) -> pa.Array:
    return list_array(np.concatenate(token_ids), list(map(len, token_ids)))
