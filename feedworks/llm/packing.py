"""Sequence packing using best-two-fit bin packing. Documents that fit in a single sequence are never split.

Each sequence is filled greedily with the longest chunk that still fits. Its shortest chunk is then replaced by two
unpacked chunks if they leave less unused space (based on Friesen and Langston, 1991).

The algorithm depends only on chunk lengths, and there are at most ``capacity`` distinct lengths regardless of corpus
size. It therefore runs on the length histogram, repeating each packing pattern for as long as it would be chosen
again. Spark then ranks the chunks by length and assigns them to the planned slots. The result matches a single
sequential pass over the whole corpus, avoiding the underfilled sequences that per-partition packing would leave.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    struct_array,
)
from feedworks.llm.frames import (
    Batches,
    make_batch_udf,
    map_batches,
    materialize_to_storage,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)
from feedworks.operators.ranking import with_row_number

SEQUENCE_CAPACITY = 4096

_TOKEN_DTYPE = np.dtype("<u4")
_CHUNK_FIELDS = {
    "doc_id": "bigint",
    "piece": "int",
    "start": "bigint",
    "length": "bigint",
    "tokens": "binary",
}

Encoder = Callable[[pa.Array], pa.Array]


class PackingPattern(NamedTuple):
    """The ordered chunk ``lengths`` of a sequence and the number of consecutive ``sequences`` with that layout."""

    lengths: list[int]
    sequences: int


def tokenize_and_chunk(
    docs: DataFrame,
    encoder_factory: Callable[[], Encoder],
    eos_id: int,
    capacity: int = SEQUENCE_CAPACITY,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and return its chunks as ``doc_id, piece, start, length, tokens``.

    Only documents longer than ``capacity`` tokens are split, and every chunk except possibly the last is full.
    ``piece`` is the zero-based chunk index, ``start`` is the chunk's token offset in the document, and ``tokens``
    holds its token ids as little-endian 32-bit integers. ``encoder_factory`` is called once per task and returns a
    function that maps an Arrow array of texts to lists of token ids.

    A null or empty text produces one chunk containing only ``eos_id``. All rows are processed, including duplicates
    and rows with a null id. Other columns are ignored, and empty input yields empty output.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")

    def chunk_batches(batches: Batches) -> Batches:
        encode = None
        for batch in batches:
            encode = encode or encoder_factory()
            encoded = encode(batch["text"])
            token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
            tokens = np.insert(
                encoded.flatten().to_numpy().astype(_TOKEN_DTYPE),
                lengths_to_offsets(token_counts)[1:],
                eos_id,
            )
            chunk_counts = token_counts // capacity + 1
            row_indices = np.arange(len(batch)).repeat(chunk_counts)
            chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            lengths = np.minimum(
                token_counts[row_indices] + 1 - chunk_indices * capacity, capacity
            )
            token_bytes = binary_array(
                tokens.view(np.uint8), lengths * _TOKEN_DTYPE.itemsize
            )
            columns = [
                batch["doc_id"].take(row_indices),
                chunk_indices.astype(np.int32),
                chunk_indices * capacity,
                lengths,
                token_bytes,
            ]
            yield pa.record_batch(columns, list(_CHUNK_FIELDS))

    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    return map_batches(
        texts_df,
        chunk_batches,
        ", ".join(f"{name} {data_type}" for name, data_type in _CHUNK_FIELDS.items()),
    )


def pack_chunks(chunks_df: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each ``doc_id, piece, length`` row a zero-based ``sequence_id`` and an ``offset``, leaving no gaps.

    Chunks of equal length are assigned to slots in ascending id order, nulls first; duplicate rows each get their own
    slot. Chunks whose length is null, less than 1 or greater than ``capacity`` cannot be packed and get nulls. Other
    columns are preserved unless they share a name with an output column; omit ``tokens`` if only the layout is
    needed. Empty input yields empty output.
    """
    row_id_col = unique_column_name(chunks_df, "row")
    chunks_df = materialize_to_storage(
        chunks_df.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    packable_df = chunks_df.filter(F.col("length").between(1, capacity)).select(
        "length", "doc_id", "piece", row_id_col
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in packable_df.groupBy("length").count().collect():
        histogram[length] = count

    slots = _Slots(list(best_two_fit(histogram)))
    slot_udf = make_batch_udf(
        chunks_df.sparkSession, slots.at, "sequence_id bigint, offset bigint"
    )
    ranked_df = with_row_number(packable_df, [], packable_df.columns, "rank").select(
        row_id_col, "rank"
    )
    return chunks_df.join(
        with_struct_fields(ranked_df, slot_udf(F.col("rank") - 1)).drop("rank"),
        row_id_col,
        "left",
    ).drop(row_id_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one ``sequence_id, tokens, doc_ids, offsets`` row per sequence.

    The offsets mark the chunk boundaries, where a trainer resets attention and position ids. Sequences are not padded.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "tokens"))
    ).alias("pieces")
    return (
        packed_df.filter("sequence_id is not null")
        .groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.tokens, binary(''), (so_far, next) -> concat(so_far, next)) as tokens",
            "pieces.doc_id as doc_ids",
            "pieces.offset as offsets",
        )
    )


def best_two_fit(histogram: np.ndarray) -> Iterator[PackingPattern]:
    """Yield packing patterns for ``histogram[n]`` chunks of each length ``n >= 1``. The last index is the capacity."""
    remaining, capacity = histogram.copy(), len(histogram) - 1
    while len(available_lengths := remaining.nonzero()[0]):
        greedy_lengths, free_space, max_length = [], capacity, capacity
        while num_candidates := np.searchsorted(
            available_lengths, min(free_space, max_length), "right"
        ):
            length = int(available_lengths[num_candidates - 1])
            copies = min(free_space // length, int(remaining[length]))
            greedy_lengths += [length] * copies
            free_space = free_space - length * copies
            max_length = length - 1
        pair = _find_best_fit_pair(
            remaining - np.bincount(greedy_lengths, minlength=len(remaining)),
            greedy_lengths[-1] + 1,
            greedy_lengths[-1] + free_space,
        )
        lengths = greedy_lengths[:-1] + pair if pair else greedy_lengths
        # The same pattern is chosen as long as every chunk it involved, including the replaced one, is still available.
        required, consumed = (
            np.bincount(chunk_lengths, minlength=len(remaining))
            for chunk_lengths in (greedy_lengths + pair, lengths)
        )
        num_sequences = (
            int(((remaining - required)[lengths] // consumed[lengths]).min()) + 1
        )
        remaining -= num_sequences * consumed
        yield PackingPattern(lengths, num_sequences)


def _find_best_fit_pair(histogram: np.ndarray, min_sum: int, max_sum: int) -> list[int]:
    """Return the two available lengths with the largest sum in ``[min_sum, max_sum]``, or an empty list.

    Ties go to the most balanced pair, which saves short chunks for filling other gaps.
    """
    available_lengths = histogram[:max_sum].nonzero()[0]
    shorter = available_lengths[2 * available_lengths <= max_sum]
    longer = available_lengths[
        np.searchsorted(available_lengths, max_sum - shorter, "right") - 1
    ]
    sums = np.where((longer > shorter) | (histogram[shorter] > 1), shorter + longer, 0)
    if sums.max(initial=0) < min_sum:
        return []
    best_index = (sums == sums.max()).nonzero()[0][-1]
    return [int(longer[best_index]), int(shorter[best_index])]


class _Slots:
    """Maps chunk ranks to slots in the planned sequences, ordered by length, sequence and offset.

    Slots are run-length encoded: a run covers ``copies`` adjacent slots of the same length in each of a range of
    consecutive sequences.
    """

    def __init__(self, patterns: list[PackingPattern]):
        runs, first_sequence = [], 0
        for lengths, sequence_count in patterns:
            offset = 0
            for length, group in groupby(lengths):
                copies = len(list(group))
                runs.append((length, first_sequence, offset, copies, sequence_count))
                offset += length * copies
            first_sequence += sequence_count
        run_table = np.array(sorted(runs), np.int64).reshape(-1, 5).T
        (
            self.lengths,
            self.first_sequences,
            self.offsets,
            self.copies,
            sequence_count,
        ) = run_table
        self.first_ranks = lengths_to_offsets(self.copies * sequence_count)

    def at(self, ranks: pa.Array) -> pa.Array:
        run_indices = np.searchsorted(self.first_ranks, ranks.to_numpy(), "right") - 1
        sequence_indices, copy_indices = np.divmod(
            ranks.to_numpy() - self.first_ranks[run_indices], self.copies[run_indices]
        )
        offsets = self.offsets[run_indices] + copy_indices * self.lengths[run_indices]
        return struct_array(
            sequence_id=self.first_sequences[run_indices] + sequence_indices,
            offset=offsets,
        )
