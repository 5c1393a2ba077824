"""Decompress archive members once into blocks of lines that can then be read in parallel.

Corruption may only be detected at the very end of an archive, and no line may be loaded until it is ruled out. The
validation pass therefore also stages each member's lines in the shared folder. The lines contain plaintext
identifiers, so they are encrypted with a key that exists only in this process's memory.

A gzip stream, zip member or tarball can only be decompressed sequentially, by one task. Large bz2 files are read in
parallel splits by Spark's codec, and large gz files by as many tasks as their streams allow. If a split read cannot be
validated, the file falls back to a single task, which determines whether it is corrupt.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.filesystem import escape_glob
from feedworks.frames import (
    create_local_df,
    get_shuffle_partitions,
    union_by_name,
    broadcast_or_checkpoint,
)
from feedworks.functions.tokens import Cipher
from feedworks.sources.archives import (
    ARCHIVE_READ_ERRORS,
    iter_line_blocks,
    read_line_blocks,
    resolve,
    iter_tarball_files,
)
from feedworks.sources.bzip2 import find_complete_files
from feedworks.sources.gzip_splits import GzipSplit, find_candidate_offsets
from feedworks.sources.text import (
    MAX_SPLIT_FILES,
    is_visible_to_spark,
    member_key,
    uri_to_path,
    read_text,
)
from feedworks.workspace import new_scratch_path

# bz2 files above this size are read by Spark, which splits them according to the session's settings.
SPLIT_BYTES = 1024**2

# gzip decompresses much faster than bz2, so its splits are larger by this factor.
_GZIP_SPLIT_SIZE_FACTOR = 32
_ENCRYPTION_KEY = secrets.token_bytes(32)
_CODEC = "zstd"
_LINES_PER_BLOCK = 4096
_ROW_GROUP_BYTES = 16 * 1024**2
# ``lines`` is a block's line count, ``size`` its uncompressed bytes, and ``before`` its line offset within the split.
# A block without data is a success marker for its split; for a gz split, ``size`` is then the compressed bytes covered.
_BLOCK_SCHEMA = "_member bigint, split bigint, before bigint, lines bigint, size bigint, data binary"
_BLOCK_ARROW_FIELDS = dict.fromkeys(
    ("_member", "split", "before", "lines", "size"), pa.int64()
) | {"data": pa.binary()}
_TAR_MEMBER_COLUMNS = ("location", "member", "header")

BatchIterator = Iterator[pa.RecordBatch]


def unpack_members(members_df: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Decompress the archive members listed as ``location, format, member_no, stored_bytes``.

    Returns ``_member`` (the :func:`member_key`) and ``unpacked`` (the staging folder) for each valid member.
    """
    spark = members_df.sparkSession
    members_df = members_df.select(
        "location", "format", "member_no", "stored_bytes", member_key("member_no")
    ).distinct()
    large_df = members_df.filter(
        (F.col("format") == "bz2")
        & (F.col("stored_bytes") > split_bytes)
        & is_visible_to_spark("location")
    )
    paths = (
        []
        if large_df.isEmpty()
        else find_complete_files(large_df)
        .select(uri_to_path("location"))
        .take(MAX_SPLIT_FILES)
    )
    split_members_df = _find_valid_members(
        spark, _decompress_splittable_files(spark, sorted(path for (path,) in paths))
    )
    gzip_split_bytes = _GZIP_SPLIT_SIZE_FACTOR * split_bytes
    if not (
        large_df := members_df.filter(
            (F.col("format") == "gz") & (F.col("stored_bytes") > gzip_split_bytes)
        )
    ).isEmpty():
        split_members_df = split_members_df.union(
            _unpack_gzip_splits(large_df, gzip_split_bytes)
        )
    remaining_df = members_df.join(split_members_df, "_member", "left_anti").drop(
        "stored_bytes"
    )
    unsplit_folder = _store(
        remaining_df.repartition(get_shuffle_partitions(members_df)).mapInArrow(
            _decompress_members, _BLOCK_SCHEMA
        )
    )
    return split_members_df.union(_find_valid_members(spark, [unsplit_folder]))


def unpack_tarballs(tarballs_df: DataFrame) -> DataFrame:
    """Decompress the tarballs listed as ``location, format``, whose members are only known after decompression.

    Returns ``location, member_no, member, header`` and ``unpacked`` (the staging folder) for each file in a valid tarball.
    """
    repartitioned_df = (
        tarballs_df.select("location", "format")
        .distinct()
        .repartition(get_shuffle_partitions(tarballs_df))
    )
    blocks_df = repartitioned_df.mapInArrow(
        _decompress_tarballs,
        ", ".join([_BLOCK_SCHEMA, *(f"{name} string" for name in _TAR_MEMBER_COLUMNS)]),
    )
    cipher = Cipher(tarballs_df.sparkSession, _ENCRYPTION_KEY)
    blocks_df = blocks_df.withColumns(
        {"member_no": F.col("_member").cast("int"), "header": cipher.seal("header")}
    )
    folder = _store(blocks_df.withColumn("_member", member_key("member_no")))
    markers_df = (
        tarballs_df.sparkSession.read.schema(blocks_df.schema)
        .parquet(escape_glob(folder))
        .filter("lines = 0")
    )
    header = cipher.unseal("header").alias("header")
    return markers_df.select(
        "location", "member_no", "member", header, F.lit(folder).alias("unpacked")
    )


def read_unpacked(members_df: DataFrame) -> DataFrame:
    """Read ``_member, line_no, line`` for one or more ``_member`` keys, each from its ``unpacked`` staging folder."""
    spark = members_df.sparkSession
    folders = members_df.agg(F.collect_set("unpacked")).first()[0]
    # Join on the folder too: another folder may hold partial output from a failed split read of the same member.
    join_keys = ["_member", "unpacked"]
    blocks_df = union_by_name(
        _read(spark, folder).withColumn("unpacked", F.lit(folder)) for folder in folders
    ).filter("lines > 0")
    preceding_lines = F.sum("lines").over(
        Window.partitionBy("_member").orderBy("split")
    ) - F.col("lines")
    offsets_df = (
        blocks_df.join(members_df, join_keys, "left_semi")
        .groupBy(*join_keys, "split")
        .agg(F.sum("lines").alias("lines"))
        .select(*join_keys, "split", preceding_lines.alias("shift"))
    )
    decrypted_data = Cipher(spark, _ENCRYPTION_KEY).unseal("data").cast("binary")
    return (
        blocks_df.join(broadcast_or_checkpoint(offsets_df), [*join_keys, "split"])
        .repartition(get_shuffle_partitions(blocks_df), "_member", "split", "before")
        .select(
            "_member",
            (F.col("shift") + F.col("before")).alias("first"),
            "size",
            decrypted_data.alias("data"),
        )
        .mapInArrow(
            _split_blocks_into_lines,
            "_member bigint, first bigint, lines array<binary>",
        )
        .selectExpr("_member", "first", "posexplode(lines) as (place, line)")
        .selectExpr("_member", "first + place as line_no", "string(line) as line")
    )


def _decompress_splittable_files(
    spark: SparkSession, paths: Sequence[str]
) -> list[str]:
    """Stage the files that Spark's codec can read and return their folders. Bisect on a read error to skip corrupt files."""
    if not paths:
        return []
    lines_df = read_text(spark, paths).select(
        member_key(), "split", F.col("line").cast("binary")
    )
    try:
        return [_store(lines_df.mapInArrow(_pack_lines_into_blocks, _BLOCK_SCHEMA))]
    except (Py4JJavaError, PySparkException) as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
    mid = len(paths) // 2
    return (
        _decompress_splittable_files(spark, paths[:mid])
        + _decompress_splittable_files(spark, paths[mid:])
        if mid
        else []
    )


def _unpack_gzip_splits(files_df: DataFrame, split_bytes: int) -> DataFrame:
    """Stage gz files in splits. Return ``_member, unpacked`` for those whose splits are all valid and cover each byte once."""
    ranges_df = files_df.selectExpr(
        "*", f"explode(sequence(0L, stored_bytes - 1, {split_bytes}L)) as start"
    )
    ranges_df = ranges_df.withColumn(
        "limit", F.least(F.col("start") + split_bytes, "stored_bytes")
    )
    folder = _store(
        ranges_df.repartition(get_shuffle_partitions(files_df)).mapInArrow(
            _decompress_gzip_ranges, _BLOCK_SCHEMA
        )
    )
    split_end = F.max(F.expr("if(lines = 0, split + size, -1)")).alias("end")
    splits_df = (
        _read(files_df.sparkSession, folder).groupBy("_member", "split").agg(split_end)
    )
    expected_end = F.coalesce(
        F.lead("split").over(Window.partitionBy("_member").orderBy("split")),
        "stored_bytes",
    )
    return (
        splits_df.join(files_df, "_member")
        .withColumn("fits", F.col("end") == expected_end)
        .groupBy("_member")
        .agg(F.expr("min(split) = 0 and bool_and(fits) as is_sound"))
        .filter("is_sound")
        .select("_member", F.lit(folder))
    )


def _store(blocks_df: DataFrame) -> str:
    spark = blocks_df.sparkSession
    folder = new_scratch_path(spark, "unpacked")
    encrypted_df = blocks_df.withColumn(
        "data", Cipher(spark, _ENCRYPTION_KEY).seal("data")
    )
    encrypted_df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        folder, compression="none"
    )
    return folder


def _read(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(escape_glob(folder))


def _find_valid_members(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    valid_df = create_local_df(spark, [], "_member bigint, unpacked string")
    for folder in folders:
        valid_df = valid_df.union(
            _read(spark, folder)
            .filter("lines = 0")
            .select("_member", F.lit(folder))
            .distinct()
        )
    return valid_df


def _decompress_members(batches: BatchIterator) -> BatchIterator:
    """Decompress each member into the blocks of a single split. A corrupt member gets no success marker."""
    for member in (row for batch in batches for row in batch.to_pylist()):
        chunks = read_line_blocks(
            member["location"], member["format"], member["member_no"]
        )
        try:
            yield from _blocks(member["_member"], 0, chunks)
        except ARCHIVE_READ_ERRORS:
            continue
        yield _build_success_marker(member["_member"], 0)


def _decompress_gzip_ranges(batches: BatchIterator) -> BatchIterator:
    """Decompress each byte range of a gz file into the blocks of one split, if a gzip stream starts in that range."""
    for byte_range in (row for batch in batches for row in batch.to_pylist()):
        fs, path = resolve(byte_range["location"])
        with fs.open_input_file(path) as compressed_file:
            for start in find_candidate_offsets(
                compressed_file, byte_range["start"], byte_range["limit"]
            ):
                split = GzipSplit(compressed_file, start, byte_range["limit"])
                with suppress(*ARCHIVE_READ_ERRORS):
                    yield from _blocks(
                        byte_range["_member"], start, iter_line_blocks(split.text())
                    )
                    yield _build_success_marker(
                        byte_range["_member"], start, split.end - start
                    )
                if split.end > start:
                    break


def _decompress_tarballs(batches: BatchIterator) -> BatchIterator:
    """Yield each tarball's blocks, with the member number in ``_member``. Success markers follow only if the whole tarball is valid."""

    def add_member_columns(
        block: pa.RecordBatch, *values: str | None
    ) -> pa.RecordBatch:
        arrays = (pa.array([value], pa.string()) for value in values)
        return pa.record_batch(
            [*block.columns, *arrays], [*_BLOCK_ARROW_FIELDS, *_TAR_MEMBER_COLUMNS]
        )

    for location, file_format in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        members = []
        with suppress(*ARCHIVE_READ_ERRORS):
            for member_no, (name, content) in enumerate(
                iter_tarball_files(location, file_format)
            ):
                chunks = iter_line_blocks(content)
                head = list(islice(chunks, 1))
                members.append(
                    (name, b"".join(head).partition(b"\n")[0].decode(errors="replace"))
                )
                yield from (
                    add_member_columns(block, location, None, None)
                    for block in _blocks(member_no, 0, chain(head, chunks))
                )
            yield from (
                add_member_columns(
                    _build_success_marker(member_no, 0), location, *member
                )
                for member_no, member in enumerate(members)
            )


def _pack_lines_into_blocks(batches: BatchIterator) -> BatchIterator:
    """Pack a task's lines into blocks, ending each split with a success marker."""
    for (member, split), chunks in groupby(
        _iter_line_chunks(batches), itemgetter(0, 1)
    ):
        yield from _blocks(member, split, (text for *_, text in chunks))
        yield _build_success_marker(member, split)


def _iter_line_chunks(batches: BatchIterator) -> Iterator[tuple[int, int, bytes]]:
    for batch in batches:
        members = batch["_member"].to_numpy()
        splits = batch["split"].to_numpy()
        is_chunk_start = np.arange(len(batch)) % _LINES_PER_BLOCK == 0
        is_chunk_start[1:] |= (members[1:] != members[:-1]) | (
            splits[1:] != splits[:-1]
        )
        for start, end in pairwise([*is_chunk_start.nonzero()[0], len(batch)]):
            yield members[start], splits[start], b"\n".join(
                batch["line"][start:end].to_numpy(zero_copy_only=False)
            )


def _blocks(member: int, split: int, chunks: Iterable[bytes]) -> BatchIterator:
    line_offset = 0
    schema = pa.schema(_BLOCK_ARROW_FIELDS)
    for chunk in chunks:
        line_count = chunk.count(b"\n") + 1
        data = pa.compress(chunk, _CODEC, asbytes=True)
        yield pa.record_batch(
            [[member], [split], [line_offset], [line_count], [len(chunk)], [data]],
            schema,
        )
        line_offset += line_count


def _build_success_marker(
    member: int, split: int, compressed_bytes: int = 0
) -> pa.RecordBatch:
    return pa.record_batch(
        [[member], [split], [None], [0], [compressed_bytes], [None]],
        pa.schema(_BLOCK_ARROW_FIELDS),
    )


def _split_blocks_into_lines(batches: BatchIterator) -> BatchIterator:
    for batch in batches:
        for row_index, (size, data) in enumerate(zip(batch["size"], batch["data"])):
            text = pa.decompress(data.as_buffer(), size.as_py(), _CODEC, asbytes=True)
            lines = pc.split_pattern(pa.array([text], pa.binary()), "\n")
            yield batch.slice(row_index, 1).select(["_member", "first"]).append_column(
                "lines", lines
            )
