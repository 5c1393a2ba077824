"""Tests for tarballs and parallel gzip reads. All test data is synthetic, and some is deliberately corrupted."""

import bz2
import gzip
import io
import random
import tarfile
from itertools import accumulate, pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedworks.sources.archives import wrap_text_stream
from feedworks.sources.deliveries import open_deliveries, read_lines
from feedworks.sources.gzip_splits import GzipSplit, find_candidate_offsets
from feedworks.sources.listing import list_files
from tests.support.compare import assert_rows
from tests.support.contacts import (
    assert_loaded,
    write_delivery,
    make_file_content,
    make_landed_source,
)

FILE_NAME_EXPR = "substring_index(path, '/', -1)"


def build_tar(files):
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as archive:
        for name, content in files.items():
            entry = tarfile.TarInfo(name)
            entry.size, entry.type = len(content), (
                tarfile.DIRTYPE if name.endswith("/") else tarfile.REGTYPE
            )
            archive.addfile(entry, io.BytesIO(content))
    return buffer.getvalue()


def compress_multi_member_gzip(data, chunk_size, level=1):
    return b"".join(
        gzip.compress(data[start : start + chunk_size], level)
        for start in range(0, len(data), chunk_size)
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"a", b"\n", b"\r", b"\xc3", b"\xa9", b"\xef\xbb\xbf"])
        ),
        min_size=1,
    )
)
def test_splits_reconstruct_text_for_any_gzip_member_boundaries(parts):
    gzip_members = [gzip.compress(b"".join(part)) for part in parts]
    reader = pa.BufferReader(b"".join(gzip_members))
    offsets = [0, *accumulate(map(len, gzip_members))]
    splits = [
        GzipSplit(reader, next(find_candidate_offsets(reader, start, end)), start + 1)
        for start, end in pairwise(offsets)
    ]
    texts = [split.text().read() for split in splits]
    assert (
        "".join(texts)
        == wrap_text_stream(io.BytesIO(gzip.decompress(b"".join(gzip_members)))).read()
    )
    assert all(text.endswith("\n") for text in list(filter(None, texts))[:-1])
    assert [split.end for split in splits] == offsets[1:]


def test_multi_member_gzip_is_decompressed_in_parallel_and_corruption_is_reported(
    spark, tmp_path
):
    rng = random.Random(1)
    lines = [rng.randbytes(rng.randrange(40)).hex().encode() for _ in range(3000)]
    # At compression level 0 these lines are stored verbatim, so they look like a gzip header and a complete member.
    lines[1000], lines[2000] = b"\x1f\x8b\x08", gzip.compress(b"decoy", mtime=0)
    data = b"\r\n".join([b"header", *lines, b""])
    multi_member = compress_multi_member_gzip(data, 3001)
    valid_files = {
        "many": multi_member,
        "one": gzip.compress(data),
        "decoys": gzip.compress(data, 0),
        "padded": multi_member + bytes(9),
    }
    corrupt_files = {
        "flipped": multi_member[:30_000]
        + bytes([multi_member[30_000] ^ 4])
        + multi_member[30_001:],
        "cut": multi_member[:-5],
    }
    for name, content in (valid_files | corrupt_files).items():
        (tmp_path / f"{name}.gz").write_bytes(content)

    members_df = open_deliveries(list_files(spark, str(tmp_path)), split_bytes=256)
    assert_rows(
        members_df.filter("status != 'read'").selectExpr(FILE_NAME_EXPR),
        [(f"{name}.gz",) for name in corrupt_files],
    )
    lines_df = read_lines(members_df).selectExpr("member", "row_no", "lower(hex(line))")
    assert_rows(
        lines_df,
        [
            (name, row_no, line.hex())
            for name in valid_files
            for row_no, line in enumerate(lines)
        ],
    )
    staging_dirs = dict(members_df.select("member", "unpacked").collect())
    assert (
        staging_dirs["many"]
        == staging_dirs["one"]
        == staging_dirs["decoys"]
        != staging_dirs["padded"]
    )
    assert (
        spark.read.parquet(staging_dirs["many"])
        .agg(F.count_distinct("split"))
        .first()[0]
        > 5
    )


def test_tarball_members_are_read_in_one_pass_unless_any_is_corrupt(spark, tmp_path):
    long_name = f"{'é' * 80}.csv"
    lines = [str(number) * 9 for number in range(20_000)]
    tar = build_tar(
        {
            "in/": b"",
            "in/a.csv": make_file_content(lines),
            f"in/{long_name}": b"\xef\xbb\xbfx|y\r\n1|2",
            "none": b"",
        }
    )
    last_header_offset = tar.rindex(b"none\0")
    contents = {
        "sound.tar.gz": gzip.compress(tar),
        "sound.bz2": bz2.compress(tar),
        "unended.tar.gz": gzip.compress(tar)[:-3],
        "halved.tar.gz": gzip.compress(tar[: len(tar) // 2]),
        "misnamed.tar.gz": gzip.compress(
            tar[:last_header_offset] + b"N" + tar[last_header_offset + 1 :]
        ),
        "only named.tar.gz": gzip.compress(make_file_content(["7"])),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    members_df = open_deliveries(list_files(spark, str(tmp_path)))
    for name in contents:
        (tmp_path / name).write_text("reading the lines must not need this file")

    files = [("a.csv", "phone|name"), (long_name, "x|y"), ("none", "")]
    expected = [
        (name, "read", *file)
        for name in ("sound.tar.gz", "sound.bz2")
        for file in files
    ]
    expected += [
        (f"{name}.tar.gz", "unreadable", None, None)
        for name in ("unended", "halved", "misnamed")
    ]
    expected += [("only named.tar.gz", "read", "only named.tar", "phone|name")]
    assert_rows(
        members_df.selectExpr(FILE_NAME_EXPR, "status", "member", "header"), expected
    )
    rows = [*(("a.csv", *line) for line in enumerate(lines)), (long_name, 0, "1|2")]
    assert_rows(
        read_lines(members_df).select("member", "row_no", "line"),
        [*rows, *rows, ("only named.tar", 0, "7")],
    )


def test_tarball_is_loaded_like_zip(spark, loader, warehouse, tmp_path):
    write_delivery(
        tmp_path,
        "t1.tar.gz",
        build_tar(
            {
                "north/part.csv": make_file_content(),
                "south/part.csv": make_file_content(),
            }
        ),
    )
    loader.load_files(make_landed_source(spark, tmp_path))
    assert_loaded(warehouse, 2)
