"""Benchmark decontamination using word-level suffix arrays over the training corpus.

Each task splits its documents into shards and builds a suffix array per shard. A binary search for every suffix of
every benchmark item then yields that suffix's longest exact match and all positions where a sufficiently long match
starts. The benchmark is streamed in blocks from shared storage for each shard. Regardless of benchmark size, the
corpus is read once and never shuffled, and a window shared by many items is located only once per block.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters. Only A to Z are lowercased.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from feedworks.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    list_array,
    lengths_to_offsets,
    one_list,
    iter_batch_slices,
    concat_ranges,
    find_runs,
    struct_array,
)
from feedworks.llm.frames import (
    Batches,
    SideTable,
    map_batches,
    make_streaming_udf,
    iter_text_chunks,
    text_bytes,
    iter_text_slices,
    with_struct_fields,
)
from feedworks.llm.suffix_sorting import sort_by_doubling

WINDOW = 10
BLOCK_BYTES = 4 * 1024**2

_SHARD_BYTES = 3 * 1024**2
_ROW_BYTES = 16
_IDS_AT_ONCE = 1 << 18
# Translation table that lowercases word bytes and maps separators to 0.
_WORD_BYTES = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_SEPARATOR = re.compile(rb"[^0-9A-Za-z\x80-\xff]")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, the ``passages`` that overlap the benchmark, and the ``item_ids`` of the matching items.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A window is ``window`` consecutive words of an item, or
    the whole item if it is shorter. A passage is a maximal run of words covered by matching windows, with a zero-based
    ``start`` and an exclusive ``end``. Passages and the deduplicated item IDs are sorted in ascending order.

    Null and empty texts in either table have no words and never match, and either table may be empty. Every distinct
    benchmark row is an item, regardless of its ID. Each document is checked independently on its full text, so its ID
    may be null or duplicated. Other columns pass through unless their names collide with an output column. Each task
    holds about ``block_bytes`` of the benchmark in memory at a time.
    """
    result_df = with_struct_fields(
        docs, _contamination_column(benchmark, window, block_bytes, with_items=True)
    )
    return result_df.withColumn("item_ids", F.sort_array(F.array_distinct("item_ids")))


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows in which :func:`find_contamination` finds a match, leaving the rest unchanged."""
    return docs.where(
        F.size(
            _contamination_column(
                benchmark, window, block_bytes, with_items=False
            ).passages
        )
        == 0
    )


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each item's longest word-level match in the corpus as ``item_id, length, item_start, doc_id, start``.

    Ties go to the match that starts earliest in the item, reported at any one of its occurrences in the corpus. Items
    with no matching words are omitted.
    """
    blocks = _write_benchmark_blocks(benchmark, block_bytes)

    def search_partition(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], _SHARD_BYTES):
                shard = _CorpusShard(batch["text"][row_slice], blocks)
                yield from (
                    shard.longest_per_item(block, batch["doc_id"][row_slice])
                    for block in shard.blocks()
                )

    texts_df = docs.select(F.col("doc_id").cast("bigint"), text_bytes().alias("text"))
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    matches_df = map_batches(
        texts_df,
        search_partition,
        f"item_id {id_type}, length long, item_start long, doc_id long, start long",
    )
    match = F.struct("length", "item_start", "doc_id", "start")
    best_match = F.min_by(match, match.withField("length", -F.col("length"))).alias(
        "best"
    )
    return matches_df.groupBy("item_id").agg(best_match).select("item_id", "best.*")


def _contamination_column(
    benchmark: DataFrame, window: int, block_bytes: int, with_items: bool
) -> Column:
    if window < 1:
        raise ValueError("a window has at least one word")
    id_type = benchmark.schema["item_id"].dataType
    finder = _ContaminationFinder(
        _write_benchmark_blocks(benchmark, block_bytes),
        window,
        to_arrow_type(id_type),
        with_items,
    )
    schema = f"n_words long, passages array<struct<start: long, end: long>>, item_ids array<{id_type.simpleString()}>"
    return make_streaming_udf(benchmark.sparkSession, finder.findings, schema)(
        text_bytes()
    )


def _write_benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> SideTable:
    """Write the benchmark to a side table with one ``item_ids, vocabulary, tokens`` row per block.

    ``tokens`` holds the items encoded against the block's vocabulary, as built by :func:`_build_token_sequence`.
    """

    def encode_blocks(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in iter_batch_slices(
                get_bytes_and_offsets(batch["text"])[1], block_bytes, len(batch)
            ):
                words, word_offsets = _words(batch["text"][row_slice])
                encoded = words.dictionary_encode()
                fields = (
                    batch["item_id"][row_slice],
                    encoded.dictionary,
                    _build_token_sequence(encoded.indices.to_numpy() + 1, word_offsets),
                )
                yield pa.record_batch(list(map(one_list, fields)), list(element_types))

    items_df = benchmark.select("item_id", text_bytes().alias("text"))
    element_types = {
        "item_ids": items_df.schema["item_id"].dataType.simpleString(),
        "vocabulary": "binary",
        "tokens": "int",
    }
    total_bytes = items_df.agg(F.sum(F.length("text") + _ROW_BYTES)).first()[0] or 0
    schema = ", ".join(
        f"{name} array<{data_type}>" for name, data_type in element_types.items()
    )
    return SideTable.write(
        map_batches(
            items_df.distinct().coalesce(total_bytes // block_bytes + 1),
            encode_blocks,
            schema,
        ),
        1,
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat word array and offsets: the index of each text's first word, then the total count."""
    data, offsets = get_bytes_and_offsets(texts)
    normalized = np.frombuffer(data.tobytes().translate(_WORD_BYTES), np.uint8)
    in_word = normalized != 0
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = (in_word & ~continues_word[:-1]).nonzero()[0]
    inclusive_ends = (in_word & ~continues_word[1:]).nonzero()[0]
    return binary_array(
        normalized[in_word], inclusive_ends - starts + 1
    ), np.searchsorted(starts, offsets)


def _build_token_sequence(numbers: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
    """Return the word IDs in ``numbers`` with a 0 terminator inserted after each text."""
    return np.insert(numbers, word_offsets[1:], 0)


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping and adjacent ranges."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = ends[:-1] < starts[1:]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


class _ContaminationFinder(NamedTuple):
    """Searches a task's documents for benchmark matches."""

    blocks: SideTable
    window: int
    id_type: pa.DataType
    with_items: bool

    def findings(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield the contamination results for ``texts`` in input order, in batches of bounded size."""
        for row_slice in iter_text_slices(texts, _SHARD_BYTES):
            if len(get_bytes_and_offsets(texts[row_slice])[0]) > _SHARD_BYTES:
                yield self._in_long_text(texts[row_slice][0].as_py())
            else:
                yield from self._in_shard(_CorpusShard(texts[row_slice], self.blocks))

    def _in_long_text(self, text: bytes) -> pa.Array:
        """Search an oversized text in chunks, prefixing each with the preceding words so that no window is split."""
        n_words = 0
        overlap = []
        passage_bounds = []
        item_ids = pa.array([], self.id_type)
        for chunk in iter_text_chunks(text, _SEPARATOR, _SHARD_BYTES):
            shard = _CorpusShard(pa.array([b" ".join([*overlap, chunk])]), self.blocks)
            (result,) = self._in_shard(shard)
            passage_bounds.append(
                np.stack(result.field("passages").flatten().flatten())
                + n_words
                - len(overlap)
            )
            item_ids = pa.concat_arrays(
                [item_ids, result.field("item_ids").flatten()]
            ).unique()
            n_words += len(shard.words) - len(overlap)
            overlap = shard.words[
                max(len(shard.words) - self.window + 1, 0) :
            ].to_pylist()
        starts, ends = _merge_ranges(*np.hstack(passage_bounds))
        passages = one_list(struct_array(start=starts, end=ends))
        return struct_array(
            n_words=np.array([n_words]), passages=passages, item_ids=one_list(item_ids)
        )

    def _in_shard(self, shard: _CorpusShard) -> Iterator[pa.Array]:
        n_texts, (starts, ends), block_matches = (
            len(shard.word_counts),
            np.zeros((2, 0), np.int64),
            [],
        )
        for block in shard.blocks():
            positions, widths, matches = shard.occurrences(block, self.window)
            starts, ends = _merge_ranges(
                np.append(starts, positions), np.append(ends, positions + widths)
            )
            if self.with_items and len(positions):
                block_matches.append(matches)
        rows, passage_starts = shard.locate(starts)
        passages = struct_array(
            start=passage_starts, end=passage_starts + ends - starts
        )
        passages = list_array(passages, np.bincount(rows, minlength=n_texts))

        ids_per_text = sum(
            (
                np.bincount(matches.rows, matches.counts, n_texts)
                for matches in block_matches
            ),
            np.zeros(n_texts),
        )
        for row_slice in iter_batch_slices(
            lengths_to_offsets(ids_per_text), _IDS_AT_ONCE
        ):
            pairs = [
                (np.zeros(0, np.int64), pa.array([], self.id_type)),
                *(matches.items_of(row_slice) for matches in block_matches),
            ]
            rows, item_ids = np.concatenate(
                [rows for rows, _ in pairs]
            ), pa.concat_arrays([ids for _, ids in pairs])
            id_lists = list_array(
                item_ids.take(rows.argsort(kind="stable")),
                np.bincount(rows, minlength=row_slice.stop)[row_slice],
            )
            yield struct_array(
                n_words=shard.word_counts[row_slice],
                passages=passages[row_slice],
                item_ids=id_lists,
            )


class _BenchmarkBlock(NamedTuple):
    """Benchmark items encoded with a shard's word IDs. The last four fields have one entry per suffix."""

    item_ids: pa.Array
    tokens: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray


class _WindowMatches(NamedTuple):
    """Matches between a shard's texts and a block's distinct windows.

    Text ``rows[i]`` contains a window that belongs to the items in ``items[firsts[i] : firsts[i] + counts[i]]``.
    """

    rows: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    def items_of(self, texts: slice) -> tuple[np.ndarray, pa.Array]:
        """Return the row index and item ID of each distinct (text, item) match within the ``texts`` slice."""
        selected = slice(*np.searchsorted(self.rows, [texts.start, texts.stop]))
        pairs = (
            self.rows[selected].repeat(self.counts[selected]) << 32
            | self.items[concat_ranges(self.firsts[selected], self.counts[selected])]
        )
        rows, items = _unpack_distinct_pairs(pairs)
        return rows, self.item_ids.take(items)


def _unpack_distinct_pairs(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    packed = np.sort(packed)
    return np.divmod(packed[find_runs(packed)[0]], 1 << 32)


class _CorpusShard:
    """Suffix array over a shard of documents. Suffixes end at words absent from the benchmark, which cannot match."""

    def __init__(self, texts: pa.Array, blocks: SideTable):
        self.words, word_offsets = _words(texts)
        encoded = self.words.dictionary_encode()
        self._blocks = blocks
        self._vocabulary = encoded.dictionary
        word_ids = np.zeros(len(self._vocabulary) + 1, np.int32)
        for block in blocks.batches("vocabulary"):
            block_word_ids = self._numbers(block)
            word_ids[block_word_ids - 1] = block_word_ids
        self.word_counts = np.diff(word_offsets)
        self.bounds = word_offsets + np.arange(len(word_offsets))
        self.tokens = _build_token_sequence(
            word_ids[encoded.indices.to_numpy()], word_offsets
        )
        self.order = sort_by_doubling(self.tokens)

    def blocks(self) -> Iterator[_BenchmarkBlock]:
        """Yield the benchmark blocks one at a time, re-encoded with this shard's word IDs."""
        for block in self._blocks.batches():
            tokens = np.append(0, self._numbers(block))[
                block["tokens"].flatten().to_numpy()
            ]
            starts = tokens.nonzero()[0]
            bounds = np.append(0, (tokens == 0).nonzero()[0] + 1)
            items = np.arange(len(bounds) - 1).repeat(np.diff(bounds) - 1)
            offsets = starts - bounds[items]
            lengths = bounds[items + 1] - 1 - starts
            yield _BenchmarkBlock(
                block["item_ids"].flatten(), tokens, starts, items, offsets, lengths
            )

    def search(
        self,
        block: _BenchmarkBlock,
        starts: np.ndarray,
        lengths: np.ndarray,
        upper_bound: bool = False,
    ) -> tuple[np.ndarray, ...]:
        """Run a vectorized binary search of the suffix array for many benchmark word sequences.

        For each query, return the rank of the first suffix not less than it or, with ``upper_bound``, of the first
        greater suffix that does not start with it. Also return the query's longest common prefix (LCP) length, in
        words, with the suffixes just before and at that rank.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        lcp_low, lcp_high = np.zeros((2, len(starts)), np.int64)
        while len(active := (low < high).nonzero()[0]):
            mid = (low[active] + high[active]) // 2
            suffix_starts = self.order[mid]
            query_starts = starts[active]
            query_lengths = lengths[active]
            lcp = np.minimum(lcp_low[active], lcp_high[active])
            pending = np.arange(len(active))
            while len(pending):
                offsets = lcp[pending]
                is_equal = (
                    self.tokens[suffix_starts[pending] + offsets]
                    == block.tokens[query_starts[pending] + offsets]
                )
                pending = pending[is_equal & (offsets < query_lengths[pending])]
                lcp[pending] += 1
            is_smaller = (
                self.tokens[suffix_starts + lcp] < block.tokens[query_starts + lcp]
            )
            go_right = np.where(lcp == query_lengths, upper_bound, is_smaller)
            low[active[go_right]], lcp_low[active[go_right]] = (
                mid[go_right] + 1,
                lcp[go_right],
            )
            high[active[~go_right]], lcp_high[active[~go_right]] = (
                mid[~go_right],
                lcp[~go_right],
            )
        return low, lcp_low, lcp_high

    def longest(self, block: _BenchmarkBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and suffix array rank of the longest match for each benchmark suffix."""
        ranks, lcp_low, lcp_high = self.search(block, block.starts, block.lengths)
        return np.maximum(lcp_low, lcp_high), ranks - (lcp_low > lcp_high)

    def longest_per_item(
        self, block: _BenchmarkBlock, doc_ids: pa.Array
    ) -> pa.RecordBatch:
        lengths, ranks = self.longest(block)
        sort_order = np.lexsort((block.offsets, -lengths, block.items))
        best = sort_order[find_runs(block.items[sort_order])[0]]
        best = best[lengths[best] > 0]
        rows, starts = self.locate(self.order[ranks[best]])
        columns = [
            block.item_ids.take(block.items[best]),
            lengths[best],
            block.offsets[best],
            doc_ids.take(rows),
        ]
        return pa.record_batch(
            [*columns, starts], ["item_id", "length", "item_start", "doc_id", "start"]
        )

    def occurrences(
        self, block: _BenchmarkBlock, window: int
    ) -> tuple[np.ndarray, np.ndarray, _WindowMatches]:
        """Find all occurrences of a block's distinct windows, returning positions, widths and text-to-item matches."""
        widths = np.minimum(block.offsets + block.lengths, window)
        matched = (self.longest(block)[0] >= widths).nonzero()[0]
        rank_bounds = [
            self.search(block, block.starts[matched], widths[matched], upper_bound)[0]
            for upper_bound in (False, True)
        ]
        widths, lows, highs, items = np.unique(
            np.stack([widths[matched], *rank_bounds, block.items[matched]]), axis=1
        )
        run_starts, item_counts = find_runs(widths << 32 | lows)
        occurrence_counts = highs[run_starts] - lows[run_starts]
        positions = self.order[concat_ranges(lows[run_starts], occurrence_counts)]
        window_ids = np.arange(len(run_starts)).repeat(occurrence_counts)
        rows, row_window_ids = _unpack_distinct_pairs(
            self.locate(positions)[0] << 32 | window_ids
        )
        return (
            positions,
            widths[run_starts][window_ids],
            _WindowMatches(
                rows,
                run_starts[row_window_ids],
                item_counts[row_window_ids],
                items,
                block.item_ids,
            ),
        )

    def locate(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert token positions in the shard to row indices and word offsets within those rows."""
        rows = np.searchsorted(self.bounds, places, "right") - 1
        return rows, places - self.bounds[rows]

    def _numbers(self, block: pa.RecordBatch) -> np.ndarray:
        """Map a block's vocabulary to the shard's 1-based word IDs. Out-of-vocabulary words share one extra ID."""
        indices = pc.index_in(block["vocabulary"].flatten(), self._vocabulary)
        return indices.fill_null(len(self._vocabulary)).to_numpy() + 1
