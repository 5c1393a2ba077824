"""Check bz2 files for completeness in parallel, without decompressing them.

Spark's codec reads a split by seeking to the next block marker. It validates every block it finds, but cannot detect a
missing block or one with a corrupt marker. Each stream ends with a combined checksum of its block checksums, so
scanning the markers is enough to verify that all blocks are present.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.frames import get_shuffle_partitions
from feedworks.sources.archives import resolve

RANGE_BYTES = 16 * 1024**2

# 48-bit markers for start of block and end of stream. They are not byte-aligned, and a 32-bit checksum follows each.
_BLOCK_MAGIC = 0x314159265359
_END_OF_STREAM_MAGIC = 0x177245385090
_MAGIC_BITS = 48
_CHECKSUM_BITS = 32
_CHECKSUM_MASK = (1 << _CHECKSUM_BITS) - 1
_MARKER_SPAN_BYTES = 11


def find_complete_files(
    files_df: DataFrame, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Return the ``location`` of each file whose checksums match and whose last stream ends at the end of the file.

    ``files_df`` must have ``location`` and ``stored_bytes`` columns. Compressed data can match a marker by chance,
    about once per 16 TB, so an excluded file is not necessarily corrupt.
    """

    @F.arrow_udf("turns int, checksum bigint, ends_file boolean")
    def summarize_ranges(locations: pa.Array, start_offsets: pa.Array) -> pa.Array:
        summary_type = pa.struct(
            {"turns": pa.int32(), "checksum": pa.int64(), "ends_file": pa.bool_()}
        )
        ranges = zip(locations.to_pylist(), start_offsets.to_pylist())
        return pa.array(
            [
                _summarize_byte_range(location, start, range_bytes)
                for location, start in ranges
            ],
            summary_type,
        )

    rotate_left_sql = f"(shiftleft(so_far, next.turns) | shiftright(so_far, {_CHECKSUM_BITS} - next.turns)) & {_CHECKSUM_MASK}"
    sorted_summaries_sql = "sort_array(collect_list(struct(start, summary))).summary"
    checksum_sql = f"aggregate({sorted_summaries_sql}, 0L, (so_far, next) -> ({rotate_left_sql}) ^ next.checksum)"
    return (
        files_df.selectExpr(
            "location", f"explode(sequence(0L, stored_bytes, {range_bytes}L)) as start"
        )
        .repartition(get_shuffle_partitions(files_df))
        .withColumn("summary", summarize_ranges("location", "start"))
        .groupBy("location")
        .agg(
            F.expr(f"{checksum_sql} = 0 and bool_or(summary.ends_file) as is_complete")
        )
        .filter("is_complete")
        .select("location")
    )


def _summarize_byte_range(
    location: str, start: int, length: int
) -> tuple[int, int, bool]:
    """Return the rotation count, partial checksum and end-of-file flag for the markers that start in a byte range.

    Each block rotates the running checksum left by one bit and XORs in its own checksum. The checksum at the end of a
    valid stream cancels the running value to zero.
    """
    file_system, path = resolve(location)
    with file_system.open_input_file(path) as input_file:
        data = input_file.read_at(length + _MARKER_SPAN_BYTES, start)
        remaining_bytes = input_file.size() - start
    block_count = 0
    running_checksum = 0
    ends_file = False
    for end_bit, marker, checksum in sorted(_find_markers(data, length)):
        if marker == _BLOCK_MAGIC:
            block_count += 1
            running_checksum = (
                running_checksum << 1 | running_checksum >> (_CHECKSUM_BITS - 1)
            ) & _CHECKSUM_MASK
        running_checksum ^= checksum
        ends_file = (
            marker == _END_OF_STREAM_MAGIC and (end_bit + 7) // 8 == remaining_bytes
        )
    return block_count % _CHECKSUM_BITS, running_checksum, ends_file


def _find_markers(data: bytes, length: int) -> Iterator[tuple[int, int, int]]:
    """Yield ``(checksum end bit, marker, checksum)`` for each marker that starts in the first ``length`` bytes."""
    for marker in (_BLOCK_MAGIC, _END_OF_STREAM_MAGIC):
        for bit_offset in range(8):
            aligned_bytes = (marker << (8 - bit_offset)).to_bytes(7)[1:6]
            match_pos = 0
            while 0 < (match_pos := data.find(aligned_bytes, match_pos + 1)) <= length:
                window = data[match_pos - 1 : match_pos - 1 + _MARKER_SPAN_BYTES].ljust(
                    _MARKER_SPAN_BYTES, b"\0"
                )
                marker_bits, checksum = divmod(
                    int.from_bytes(window) >> (8 - bit_offset), 1 << _CHECKSUM_BITS
                )
                if marker_bits % (1 << _MAGIC_BITS) == marker:
                    yield 8 * (
                        match_pos - 1
                    ) + bit_offset + _MAGIC_BITS + _CHECKSUM_BITS, marker, checksum
