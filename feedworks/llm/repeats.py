"""Exact substring deduplication with suffix arrays: remove every passage that occurs earlier in the corpus.

A *window* is a substring of ``min_length`` bytes. A suffix array of the whole corpus does not fit in one task, so
windows are partitioned by their *anchor* (minimizer), the minimum hash of the shorter substrings they contain. Equal
windows have equal anchors, and consecutive windows usually share an anchor, so they are shuffled together as one
*segment* of text (the ``piece`` column).

1. Shuffle only the anchors. A window whose anchor occurs once is unique; the rest are duplicate *candidates* (the
   ``suspects`` column).
2. Group the candidates' distinct segments by anchor and build a suffix array per anchor. Equal windows are adjacent in
   it, which identifies the first occurrence of each. A skewed anchor with too many segments is repartitioned by a
   longer anchor, and ultimately by the whole window, so that a common phrase cannot overload a task.
3. Treat every candidate that is not a first occurrence as a duplicate and remove its bytes.

Hashes only determine which windows are sorted together. Equality is always checked on the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.frames import union_by_name
from feedworks.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    list_array,
    lengths_to_offsets,
    iter_batch_slices,
    concat_ranges,
    find_runs,
    struct_array,
)
from feedworks.llm.frames import (
    SLICE_BYTES,
    Batches,
    make_batch_udf,
    document_key,
    map_batches,
    materialize_to_storage,
    text_bytes,
    unique_column_name,
    with_struct_fields,
)
from feedworks.llm.suffix_sorting import MAX_GROUPED_BYTES, sort_by_grouping
from feedworks.operators.joins import lookup_join

MIN_LENGTH = 100
MAX_SEGMENTS = 32

# Anchor length for each successive pass, as a fraction of the window length.
_ANCHOR_WINDOW_RATIOS = (0.4, 0.8, 1.0)
_SORT_BATCH_BYTES = 800_000
_MAX_COMBINER_ANCHORS = 500_000
# A span is packed into one integer, with its start in the high bits and its length in the low bits. Storing the end
# instead would make the halves nearly cancel in the JVM's hash, so building a large set of spans would be quadratic.
_SPAN_LENGTH_BITS = 32
_SEGMENT_SCHEMA = "anchor bigint, key bigint, digest int, start bigint, piece binary"

# Parallel arrays holding each span's row index, start and exclusive end.
_Spans = tuple[np.ndarray, np.ndarray, np.ndarray]


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = MIN_LENGTH, max_pieces: int = MAX_SEGMENTS
) -> DataFrame:
    """Add ``removed``, the maximal ``start, end`` spans of duplicate bytes, and ``kept``, the remaining bytes.

    A byte of the UTF-8 text is a duplicate if it lies in a ``min_length``-byte window that also starts earlier, either
    in a document with a smaller id or in the same document, where the two may overlap. Matches never cross document
    boundaries. A removed span can split a character, so ``kept`` is binary. A null text is treated as empty.

    Rows with a null id are ordered last, and different texts with the same id are ordered by text hash. Rows with the
    same id and text count as one document and get the same result. ``max_pieces`` limits the size of each suffix array
    and does not affect the result. Empty input produces empty output. Other columns pass through unless their names
    collide with an output column.
    """
    if not 0 < 2 * min_length * max_pieces <= MAX_GROUPED_BYTES:
        raise ValueError(
            f"min_length times max_pieces must be from 1 to {MAX_GROUPED_BYTES // 2}"
        )
    texts = docs.select(
        document_key().alias("key"),
        F.hash("text").alias("digest"),
        text_bytes().alias("piece"),
    )
    candidates = materialize_to_storage(_find_candidate_spans(texts, min_length))
    first_occurrences = _find_first_occurrences(
        texts.join(candidates, "key"), min_length, max_pieces
    )
    occurrences_by_doc = first_occurrences.groupBy("key").agg(
        F.collect_list(F.struct("digest", "span")).alias("firsts")
    )
    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "found")
    doc_spans = candidates.join(occurrences_by_doc, "key", "left").select(
        "key", F.struct("suspects", "firsts")
    )

    joined = docs.withColumn(key_col, document_key()).join(
        materialize_to_storage(doc_spans.toDF(key_col, spans_col)), key_col, "left"
    )
    remove_spans_udf = make_batch_udf(
        docs.sparkSession,
        partial(_remove_duplicate_spans, window=min_length),
        "removed array<struct<start: int, end: int>>, kept binary",
    )
    result = remove_spans_udf(
        text_bytes(), F.hash("text"), F.col(spans_col).suspects, F.col(spans_col).firsts
    )
    return with_struct_fields(joined, result).drop(key_col, spans_col)


def _find_candidate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return ``suspects``, the spans of candidate window start positions, for each ``key`` that has any."""
    schema = "anchor bigint, key bigint, span bigint, repeated boolean"
    anchors = map_batches(
        texts.drop("digest"), partial(_emit_anchors, window=window), schema
    )
    with_counts = anchors.withColumn(
        "occurrences", F.count("*").over(Window.partitionBy("anchor"))
    )
    spans = (
        with_counts.filter("repeated or occurrences > 1")
        .groupBy("key")
        .agg(F.collect_set("span").alias("spans"))
    )
    merge_spans_udf = make_batch_udf(texts.sparkSession, _merge_spans, "array<bigint>")
    return spans.select("key", merge_spans_udf("spans").alias("suspects"))


def _find_first_occurrences(
    texts: DataFrame, window: int, max_pieces: int
) -> DataFrame:
    """Return ``key, digest, span`` for the candidate windows that have no earlier occurrence."""
    texts = texts.withColumn("start", F.lit(0))
    pass_results = []
    for anchor_ratio in _ANCHOR_WINDOW_RATIOS:
        segments = map_batches(
            texts,
            partial(_emit_segments, window=window, share=anchor_ratio),
            _SEGMENT_SCHEMA,
        )
        earliest = F.min(F.struct("key", "digest", "start")).alias("origin")
        distinct_segments = materialize_to_storage(
            segments.groupBy("anchor", "piece")
            .agg(earliest)
            .select("anchor", "origin.*", "piece")
        )
        bucket_limit = max_pieces if anchor_ratio < 1 else MAX_GROUPED_BYTES
        skewed_anchors = materialize_to_storage(
            distinct_segments.groupBy("anchor")
            .count()
            .filter(F.col("count") > bucket_limit)
            .select("anchor")
        )
        is_last_pass = skewed_anchors.isEmpty()
        buckets = (
            (
                distinct_segments
                if is_last_pass
                else lookup_join(
                    distinct_segments, skewed_anchors, ["anchor"], "left_anti"
                )
            )
            .groupBy("anchor")
            .agg(
                F.collect_list(F.struct("key", "digest", "start", "piece")).alias(
                    "pieces"
                )
            )
            .sortWithinPartitions(F.size("pieces"))
        )
        pass_results.append(
            map_batches(
                buckets,
                partial(_search_batches, window=window),
                "key bigint, digest int, span bigint",
            )
        )
        if is_last_pass:
            break
        full_span = F.array((F.length("piece") - window + 1).cast("bigint"))
        texts = lookup_join(
            distinct_segments, skewed_anchors, ["anchor"], "left_semi"
        ).withColumn("suspects", full_span)
    return union_by_name(pass_results)


class _Segments(NamedTuple):
    """Runs of windows sharing an anchor: the source row, span of window starts, and whether the anchor recurs in it."""

    anchors: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    recurs: np.ndarray


def _sliding_byte_words(data: np.ndarray, width: int) -> np.ndarray:
    """Read the ``width`` bytes (at most 8) at each position as an unsigned integer."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(data), "<u8", padded, strides=1) & np.uint64(
        (1 << 8 * width) - 1
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> 32)) * np.uint64(0x9E3779B97F4A7C15)


def _iter_segments(
    texts: pa.Array, spans: _Spans, window: int, share: float
) -> Iterator[_Segments]:
    """Yield the segments of the windows that start within ``spans``, processing a bounded amount of text at a time."""
    data, offsets = get_bytes_and_offsets(texts)
    rows, starts, ends = spans
    # Different texts with the same id share candidate spans, so a span may extend past the end of a text.
    rows, starts, ends = _split_spans(
        rows, starts, np.minimum(ends, np.diff(offsets)[rows] - window + 1), SLICE_BYTES
    )
    byte_starts = offsets[rows] + starts
    lengths = ends - starts + window - 1
    for chunk in iter_batch_slices(lengths_to_offsets(lengths), SLICE_BYTES):
        chunk_data = np.concatenate(
            [
                data[start : start + length]
                for start, length in zip(byte_starts[chunk], lengths[chunk])
            ]
        )
        segments = _find_segments(
            chunk_data, lengths_to_offsets(lengths[chunk]), window, share
        )
        shifts = starts[chunk][segments.rows]
        yield segments._replace(
            rows=rows[chunk][segments.rows],
            starts=segments.starts + shifts,
            ends=segments.ends + shifts,
        )


def _split_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_size: int
) -> _Spans:
    """Split spans into chunks of at most ``max_size``, dropping empty spans."""
    chunk_counts = np.maximum(ends - starts + max_size - 1, 0) // max_size
    starts = starts.repeat(chunk_counts) + max_size * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    return (
        rows.repeat(chunk_counts),
        starts,
        np.minimum(starts + max_size, ends.repeat(chunk_counts)),
    )


def _find_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, share: float
) -> _Segments:
    anchor_length = max(round(window * share), 1)
    covered = min(anchor_length, 8)
    hashes = _mix_hash(_sliding_byte_words(data, covered))
    while step := min(covered, anchor_length - covered):
        hashes = _mix_hash(hashes[:-step]) + hashes[step:]
        covered = covered + step
    anchors, covered = hashes, 1
    while step := min(covered, window - anchor_length + 1 - covered):
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered = covered + step

    is_start = np.zeros(len(data) + 1, bool)
    is_start[1 : len(anchors)] = anchors[1:] != anchors[:-1]
    is_start[offsets] = is_start[np.maximum(offsets[1:] - window + 1, offsets[:-1])] = (
        True
    )
    boundaries = is_start.nonzero()[0]
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] + window <= offsets[rows + 1]
    # Periodic text has the same anchor throughout, so split it to keep the segment length bounded.
    rows, starts, ends = _split_spans(
        rows[in_bounds], boundaries[:-1][in_bounds], boundaries[1:][in_bounds], window
    )
    anchor_entry_positions = (hashes[window - anchor_length :] == anchors).nonzero()[0]
    recurs = np.searchsorted(anchor_entry_positions, starts, "right") < np.searchsorted(
        anchor_entry_positions, ends
    )
    return _Segments(
        anchors[starts].view(np.int64),
        rows,
        starts - offsets[rows],
        ends - offsets[rows],
        recurs,
    )


def _emit_anchors(batches: Batches, window: int) -> Batches:
    """Emit each segment's anchor. Of the duplicates detected map-side, only one is sent to the anchor's reducer."""

    def combine(buffer: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        anchors, keys, spans, repeated = map(np.concatenate, zip(*buffer, strict=True))
        anchor_codes = pa.array(anchors).dictionary_encode().indices.to_numpy()
        is_first = np.diff(np.maximum.accumulate(anchor_codes), prepend=-1) > 0
        anchors = np.where(is_first, anchors, keys)
        repeated |= np.bincount(anchor_codes)[anchor_codes] > 1
        return pa.record_batch(
            {"anchor": anchors, "key": keys, "span": spans, "repeated": repeated}
        )

    buffer, num_buffered = [], 0
    for batch in batches:
        lengths = np.diff(get_bytes_and_offsets(batch["piece"])[1])
        full_spans = np.arange(batch.num_rows), np.zeros_like(lengths), lengths
        for segments in _iter_segments(
            batch["piece"], full_spans, window, _ANCHOR_WINDOW_RATIOS[0]
        ):
            keys = batch["key"].to_numpy()[segments.rows]
            buffer.append(
                (
                    segments.anchors,
                    keys,
                    _pack_spans(segments.starts, segments.ends),
                    segments.recurs,
                )
            )
            if (num_buffered := num_buffered + len(keys)) >= _MAX_COMBINER_ANCHORS:
                yield combine(buffer)
                buffer, num_buffered = [], 0
    if buffer:
        yield combine(buffer)


def _emit_segments(batches: Batches, window: int, share: float) -> Batches:
    """Emit the candidate segments, including their bytes, from full texts or from the previous pass's segments."""
    for batch in batches:
        data, offsets = get_bytes_and_offsets(batch["piece"])
        for anchors, rows, starts, ends, _ in _iter_segments(
            batch["piece"], _unpack_spans(batch["suspects"]), window, share
        ):
            lengths = ends - starts + window - 1
            yield pa.record_batch(
                {
                    "anchor": anchors,
                    "key": batch["key"].take(rows),
                    "digest": batch["digest"].take(rows),
                    "start": batch["start"].to_numpy()[rows] + starts,
                    "piece": binary_array(
                        data.take(concat_ranges(offsets[rows] + starts, lengths)),
                        lengths,
                    ),
                }
            )


def _search_batches(batches: Batches, window: int) -> Batches:
    for batch in batches:
        buckets = batch["pieces"]
        segment_offsets = get_bytes_and_offsets(buckets.flatten().field("piece"))[1]
        for chunk in iter_batch_slices(
            segment_offsets[lengths_to_offsets(buckets.value_lengths().to_numpy())],
            _SORT_BATCH_BYTES,
        ):
            yield _search_buckets(buckets[chunk], window)


def _search_buckets(buckets: pa.Array, window: int) -> pa.RecordBatch:
    """Build a suffix array over each bucket's segments and return the first occurrence of every distinct window."""
    keys, digests, segment_starts, texts = buckets.flatten().flatten()
    data, offsets = get_bytes_and_offsets(texts)
    suffix_array = sort_by_grouping(
        data, offsets[lengths_to_offsets(buckets.value_lengths().to_numpy())]
    )
    byte_to_segment = np.arange(len(texts)).repeat(np.diff(offsets))
    suffix_array = suffix_array[
        suffix_array + window <= offsets[byte_to_segment[suffix_array] + 1]
    ]

    doc_ranks = np.unique(
        np.stack([keys.to_numpy(), digests.to_numpy()], axis=1),
        axis=0,
        return_inverse=True,
    )[1]
    shifts = segment_starts.to_numpy() - offsets[:-1]
    corpus_positions = ((doc_ranks << _SPAN_LENGTH_BITS) + shifts)[
        byte_to_segment[suffix_array]
    ] + suffix_array
    group_starts = _differs_from_previous(data, suffix_array, window).nonzero()[0]
    earliest = np.minimum.reduceat(corpus_positions, group_starts).repeat(
        np.diff(group_starts, append=len(suffix_array))
    )
    is_first = np.zeros(len(data), bool)
    is_first[suffix_array[corpus_positions == earliest]] = True

    first_positions = is_first.nonzero()[0]
    run_starts, lengths = find_runs(
        first_positions
        + byte_to_segment[first_positions]
        - np.arange(len(first_positions))
    )
    segment_indices = byte_to_segment[first_positions[run_starts]]
    starts = first_positions[run_starts] + shifts[segment_indices]
    spans = _pack_spans(starts, starts + lengths)
    return pa.record_batch(
        {
            "key": keys.take(segment_indices),
            "digest": digests.take(segment_indices),
            "span": spans,
        }
    )


def _differs_from_previous(
    data: np.ndarray, suffix_array: np.ndarray, window: int
) -> np.ndarray:
    width = min(window, 8)
    words = _sliding_byte_words(data, width)
    equal_indices = np.arange(1, len(suffix_array))
    for offset in [*range(0, window - width, width), window - width]:
        equal_indices = equal_indices[
            words[suffix_array[equal_indices] + offset]
            == words[suffix_array[equal_indices - 1] + offset]
        ]
    differs = np.ones(len(suffix_array), bool)
    differs[equal_indices] = False
    return differs


def _pack_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return starts << _SPAN_LENGTH_BITS | (ends - starts)


def _unpack_spans(lists: pa.Array, spans: pa.Array | None = None) -> _Spans:
    """Unpack a list column of packed spans into ``row, start, end`` arrays."""
    packed = (lists.flatten() if spans is None else spans).to_numpy()
    rows = np.arange(len(lists)).repeat(lists.value_lengths().fill_null(0).to_numpy())
    starts, lengths = np.divmod(packed, 1 << _SPAN_LENGTH_BITS)
    return rows, starts, starts + lengths


def _union_spans(rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> _Spans:
    """Sort each row's spans and merge those that overlap or are adjacent."""
    starts = np.sort(rows << _SPAN_LENGTH_BITS | starts)
    ends = np.sort(rows << _SPAN_LENGTH_BITS | ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = ends[:-1] < starts[1:]
    return *np.divmod(starts[is_gap[:-1]], 1 << _SPAN_LENGTH_BITS), ends[is_gap[1:]] % (
        1 << _SPAN_LENGTH_BITS
    )


def _merge_spans(lists: pa.Array) -> pa.Array:
    rows, starts, ends = _union_spans(*_unpack_spans(lists))
    return list_array(
        _pack_spans(starts, ends), np.bincount(rows, minlength=len(lists))
    )


def _remove_duplicate_spans(
    texts: pa.Array,
    digests: pa.Array,
    suspects: pa.Array,
    firsts: pa.Array,
    window: int,
) -> pa.Array:
    data, offsets = get_bytes_and_offsets(texts)
    lengths = np.diff(offsets)
    rows, starts, ends = _unpack_spans(suspects)
    first_digests, first_spans = firsts.flatten().flatten()
    first_rows, first_starts, first_ends = _unpack_spans(firsts, first_spans)
    digest_matches = first_digests.to_numpy() == digests.to_numpy()[first_rows]
    # First occurrences are a subset of the candidates, so a duplicate span starts where a candidate span starts or a
    # first-occurrence span ends, and ends where a candidate span ends or a first-occurrence span starts.
    starts = np.sort(
        np.append(
            rows << _SPAN_LENGTH_BITS | starts,
            (first_rows << _SPAN_LENGTH_BITS | first_ends)[digest_matches],
        )
    )
    ends = np.sort(
        np.append(
            rows << _SPAN_LENGTH_BITS | ends,
            (first_rows << _SPAN_LENGTH_BITS | first_starts)[digest_matches],
        )
    )
    rows, starts = np.divmod(starts, 1 << _SPAN_LENGTH_BITS)
    ends = np.minimum(ends % (1 << _SPAN_LENGTH_BITS), lengths[rows] - window + 1)
    is_duplicate = starts < ends
    rows, starts, ends = _union_spans(
        rows[is_duplicate], starts[is_duplicate], ends[is_duplicate] + window - 1
    )

    boundaries = np.stack(
        [offsets[rows] + starts, offsets[rows] + ends], axis=1
    ).ravel()
    keep_mask = (np.arange(len(boundaries) + 1) % 2 == 0).repeat(
        np.diff(boundaries, prepend=0, append=len(data))
    )
    np.subtract.at(lengths, rows, ends - starts)
    spans = struct_array(start=starts.astype(np.int32), end=ends.astype(np.int32))
    return struct_array(
        removed=list_array(spans, np.bincount(rows, minlength=len(texts))),
        kept=binary_array(data[keep_mask], lengths),
    )
