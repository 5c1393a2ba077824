"""Fast encoding for BPE tokenizers that drop whitespace and use an end-of-word suffix.

These tokenizers encode each whitespace-separated chunk independently, so only the distinct chunks in a batch need to
be encoded. Nearly all chunks consist of characters that normalise one-to-one. These take a fast path: they are split
into words with vectorised operations and merged by ``tiktoken``, with a trailing space as the end-of-word suffix. All
other chunks fall back to the ``tokenizers`` library, which is also used to classify each character. The token ids
therefore match the library's exactly.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from feedworks.llm.arrays import (
    to_code_points,
    list_array,
    map_characters,
    lengths_to_offsets,
    one_list,
)
from feedworks.llm.bpe import build_byte_decoder

# The normalisation and pre-tokenisation steps that a supported tokenizer file must define.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# A word is a run of letters, a run of symbols or a single digit. _INTRICATE marks context-dependent characters.
_LETTER, _SIGN, _DIGIT, _INTRICATE, _CHUNK_END = range(5)
_KIND_BITS = 3


@dataclass(frozen=True)
class WordBpe:
    """The contents of a tokenizer file, read on the driver and serialised with the tasks."""

    definition: str

    @classmethod
    def load(cls, path: str | None = None) -> WordBpe:
        """Read a file of the ``tokenizers`` library, by default ``$TOKENIZER_DIR/word_bpe_49k.json``."""
        definition = Path(
            path or f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
        ).read_text("utf-8")
        spec = json.loads(definition)
        steps = (spec["normalizer"] or {}).get("normalizers"), (
            spec["pre_tokenizer"] or {}
        ).get("pretokenizers")
        if steps != (_NORMALIZERS, _PRE_TOKENIZERS) or not spec["model"].get(
            "end_of_word_suffix"
        ):
            raise ValueError(
                "only lower-casing BPE tokenizers with an end-of-word mark are supported"
            )
        return cls(definition)

    def encoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that encodes non-null texts as token id lists. Special tokens are encoded as their ids."""
        return _Encoder(self.definition)


class _Encoder:
    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.special_starts = {token["content"][0] for token in spec["added_tokens"]}
        self.described = cache(self._describe)

        model = spec["model"]
        byte_decoder = build_byte_decoder()
        suffix = model["end_of_word_suffix"]
        alphabet = [token for token in model["vocab"] if len(token) == 1]
        # Suffixed bytes rank before all merges, so a word's last byte is always merged with the trailing space first.
        tokens = [
            *alphabet,
            *(char + suffix for char in alphabet),
            *("".join(pair) for pair in model["merges"]),
        ]
        token_bytes = [
            b" ".join(
                part.translate(byte_decoder).encode("latin-1")
                for part in token.split(suffix)
            )
            for token in tokens
        ]
        ranks = {token: rank for rank, token in enumerate(token_bytes)}
        self.ids = np.array([model["vocab"][token] for token in tokens], np.int32)
        self.chunk_end = ranks[b"\n"]
        self.merger = tiktoken.Encoding(
            "words", pat_str=r"[^ \n]+ |\n", mergeable_ranks=ranks, special_tokens={}
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        chunks = pc.ascii_split_whitespace(texts)
        dict_encoded = chunks.flatten().dictionary_encode()
        ids_by_chunk = self._encode_chunks(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        text_offsets = ids_by_chunk.offsets.to_numpy()[
            lengths_to_offsets(chunks.value_lengths().to_numpy())
        ]
        return list_array(ids_by_chunk.flatten(), np.diff(text_offsets))

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        joined = pc.binary_join(one_list(chunks), pa.scalar("\n", chunks.type))[
            0
        ].as_py()
        packed = map_characters(to_code_points(f"{joined}\n"), self.described)
        code_points = packed >> _KIND_BITS
        kinds = (packed % (1 << _KIND_BITS)).astype(np.uint8)
        lengths = pc.utf8_length(chunks).to_numpy() + 1
        needs_fallback = np.logical_or.reduceat(
            kinds == _INTRICATE, lengths_to_offsets(lengths)[:-1]
        )
        keep_mask = ~needs_fallback.repeat(lengths) | (kinds == _CHUNK_END)
        fast_path_ids = self._merge(code_points[keep_mask], kinds[keep_mask])

        fallback_chunks = chunks.filter(needs_fallback).to_pylist()
        fallback_ids = pa.array(
            [
                self.library.encode(chunk, add_special_tokens=False).ids
                for chunk in fallback_chunks
            ],
            fast_path_ids.type,
        )
        indices = np.where(
            needs_fallback,
            len(chunks) - 1 + needs_fallback.cumsum(),
            np.arange(len(chunks)),
        )
        return pa.concat_arrays([fast_path_ids, fallback_ids]).take(indices)

    def _merge(self, code_points: np.ndarray, kinds: np.ndarray) -> pa.Array:
        """Apply BPE merges to the concatenated, normalised chunks and return each chunk's token ids."""
        ends_word = (kinds[:-1] != _CHUNK_END) & (
            (kinds[:-1] != kinds[1:]) | (kinds[:-1] == _DIGIT)
        )
        spaced = np.insert(code_points, ends_word.nonzero()[0] + 1, ord(" "))
        ranks = self.merger.encode_to_numpy(
            spaced.tobytes().decode("utf-32-le"), disallowed_special=()
        )
        ends_chunk = ranks == self.chunk_end
        return list_array(
            self.ids[ranks[~ends_chunk]],
            np.diff(ends_chunk.nonzero()[0], prepend=-1) - 1,
        )

    def _describe(self, character: str) -> int:
        """Pack a character's normalised code point (high bits) and its kind (low bits) into an int."""
        if character == "\n":
            return ord(character) << _KIND_BITS | _CHUNK_END
        normalized = self.library.normalizer.normalize_str(character)
        may_compose = (
            unicodedata.category(character) in ("Mn", "Mc", "Me", "Cn")
            or "ᄀ" <= character <= "ᇿ"
        )
        if (
            len(normalized) != 1
            or normalized in " '"
            or may_compose
            or character in self.special_starts
        ):
            return _INTRICATE
        num_words = len(
            self.library.pre_tokenizer.pre_tokenize_str(f"a{normalized}{normalized}")
        )
        return (
            ord(normalized) << _KIND_BITS | {1: _LETTER, 2: _SIGN, 3: _DIGIT}[num_words]
        )
