"""Tests for the text file, archive and log readers. All test data is synthetic."""

import bz2
import gzip
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from feedworks.frames import create_local_df
from feedworks.operators.carriers import union_sheets
from feedworks.session import using_settings
from feedworks.sources.bzip2 import find_complete_files
from feedworks.sources.delimited import explode_fields
from feedworks.sources.deliveries import (
    compute_line_statistics,
    open_deliveries,
    read_lines,
)
from feedworks.sources.listing import build_file_inventory, list_files
from feedworks.sources.run_log import parse_error_entries, read_log_files
from tests.support.compare import assert_rows
from tests.support.contacts import write_delivery, make_file_content


def test_row_numbers_are_preserved_across_splits_and_formats(spark, tmp_path):
    lines = [
        f"{number}|{'é' * (number % 40)}" if number % 7 else ""
        for number in range(30_000)
    ]
    names = ("t1.csv", "t2.csv.gz", "t3.csv.bz2")
    for name in names:
        write_delivery(tmp_path, name, make_file_content(lines))
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "70000"}):
        lines_df = read_lines(open_deliveries(list_files(spark, str(tmp_path))))
        assert_rows(
            lines_df.select("row_no", "line"), list(enumerate(lines)) * len(names)
        )
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_plain_files_beyond_max_split_files_are_streamed_with_same_result(
    spark, tmp_path
):
    for month in range(5):
        write_delivery(
            tmp_path, f"t{month}.csv", make_file_content([f"{month}", "", "é"])
        )
    lines_df = read_lines(
        open_deliveries(list_files(spark, str(tmp_path))), max_split_files=2
    )
    assert len(lines_df.inputFiles()) == 2
    assert_rows(
        lines_df.select("row_no", "line"),
        [row for month in range(5) for row in enumerate([f"{month}", "", "é"])],
    )


def test_ragged_lines_are_padded_or_skipped_and_quotes_are_literal(spark):
    lines = ['"a|007', "NA", "a|b|c", "", " NA |\\"]
    lines_df = create_local_df(
        spark, enumerate(lines), "row_no int, line string"
    ).withColumn("header", F.lit("One|TWO"))
    assert_rows(
        explode_fields(lines_df, F.lit("|"), ["row_no"]).drop("field_no"),
        [
            (0, "one", '"a'),
            (0, "two", "007"),
            (1, "one", None),
            (1, "two", None),
            (4, "one", " NA "),
            (4, "two", "\\"),
        ],
    )


def test_corrupt_archive_is_reported_alongside_readable_archives(spark, tmp_path):
    write_delivery(tmp_path, "t1.zip", make_file_content(["ab", "ab", "", "é"]))
    write_delivery(tmp_path, "t2.zip").write_bytes(b"deliberately not a zip")
    write_delivery(tmp_path, "t3.7z")
    members_df = open_deliveries(list_files(spark, str(tmp_path))).withColumnRenamed(
        "member", "file_name"
    )
    assert_rows(
        compute_line_statistics(members_df).drop("path"),
        [
            ("first.csv", "zip", "read", 4, 3, 5),
            ("second.csv", "zip", "read", 4, 3, 5),
            (None, "zip", "unreadable", None, None, None),
            (None, "7z", "unsupported", None, None, None),
        ],
    )


@pytest.fixture(scope="module")
def random_lines():
    """Return poorly compressible lines that span about a dozen minimum-size bz2 blocks."""
    rng = random.Random(1)
    return [rng.randbytes(rng.randrange(40)).hex() for _ in range(30_000)]


@pytest.fixture
def small_splits(spark):
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "70000"}):
        yield


def test_large_bz2_is_decompressed_in_parallel_with_exact_row_numbers(
    spark, tmp_path, random_lines, small_splits
):
    content = make_file_content(random_lines).replace(b"0\n", b"0\r\n")
    (tmp_path / "one stream.bz2").write_bytes(bz2.compress(content, 1))
    (tmp_path / "two [streams].bz2").write_bytes(
        bz2.compress(content[:500_001], 1) + bz2.compress(content[500_001:], 1)
    )
    members_df = open_deliveries(list_files(spark, str(tmp_path)), split_bytes=70_000)
    assert (
        spark.read.parquet(members_df.first().unpacked)
        .select("split")
        .distinct()
        .count()
        > 5
    )
    assert_rows(
        read_lines(members_df).select("row_no", "line"),
        list(enumerate(random_lines)) * 2,
    )


def make_corrupted_copies(valid_bz2):
    """Return corrupted copies of a bz2 file, keyed by corruption type. Spark's codec detects only the first two."""
    middle = len(valid_bz2) // 2
    return {
        "flipped": valid_bz2[:middle]
        + bytes([valid_bz2[middle] ^ 4])
        + valid_bz2[middle + 1 :],
        "halved": valid_bz2[:middle],
        "unended": valid_bz2[:-9],
        "unmarked": valid_bz2 + valid_bz2[:4] + b"\0" + valid_bz2[5:],
    }


def test_block_markers_identify_complete_bz2_files(spark, tmp_path, random_lines):
    valid_bz2 = bz2.compress(make_file_content(random_lines * 3), 1)
    for name, content in {
        "sound": valid_bz2,
        "doubled": valid_bz2 * 2,
        **make_corrupted_copies(valid_bz2),
    }.items():
        (tmp_path / name).write_bytes(content)
    files_df = list_files(spark, str(tmp_path)).withColumnRenamed(
        "size_bytes", "stored_bytes"
    )
    for range_bytes in (9973, len(valid_bz2) - 7, 1 << 24):
        names_df = find_complete_files(files_df, range_bytes).select(
            F.substring_index("location", "/", -1)
        )
        assert_rows(names_df, [("sound",), ("doubled",), ("flipped",)])


def test_corrupt_large_bz2_is_reported_alongside_valid_files(
    spark, tmp_path, random_lines, small_splits
):
    valid_bz2 = bz2.compress(make_file_content(random_lines), 1)
    for name, content in {
        "sound": valid_bz2,
        "padded": valid_bz2 + bytes(100),
        **make_corrupted_copies(valid_bz2),
    }.items():
        (tmp_path / f"{name}.bz2").write_bytes(content)
    members_df = open_deliveries(list_files(spark, str(tmp_path)), split_bytes=70_000)
    stats_df = compute_line_statistics(
        members_df.withColumn("file_name", F.regexp_extract("path", r"(\w+)\.bz2", 1))
    )
    expected = [(name, "unreadable", None) for name in make_corrupted_copies(valid_bz2)]
    expected += [(name, "read", len(random_lines)) for name in ("sound", "padded")]
    assert_rows(stats_df.select("file_name", "status", "line_count"), expected)


def test_archives_are_decompressed_only_on_open_and_staged_encrypted(spark, tmp_path):
    lines = ["0987654321|an", "", "0912|binh"]
    archives = [
        write_delivery(tmp_path, name, make_file_content(lines))
        for name in ("t1.zip", "t2.csv.gz", "t3.csv.bz2")
    ]
    members_df = open_deliveries(list_files(spark, str(tmp_path)))
    for archive in archives:
        archive.write_text("reading the lines must not need this file")
    assert_rows(
        read_lines(members_df).select("row_no", "line"), list(enumerate(lines)) * 4
    )
    assert "0987654321" not in repr(
        spark.read.parquet(members_df.first().unpacked).collect()
    )


def test_one_corrupt_member_makes_zip_unreadable(spark, tmp_path, random_lines):
    archive = write_delivery(tmp_path, "t1.zip", make_file_content(random_lines))
    content = bytearray(archive.read_bytes())
    content[-1000] ^= 1
    archive.write_bytes(content)
    members_df = open_deliveries(list_files(spark, str(tmp_path)))
    assert_rows(
        members_df.select("status", "member", "unpacked"), [("unreadable", None, None)]
    )
    assert read_lines(members_df).isEmpty()


@pytest.mark.parametrize("handed", [1000, 5])
def test_tree_with_single_top_level_folder_is_listed_in_parallel(
    spark, tmp_path, monkeypatch, handed
):
    monkeypatch.setattr("feedworks.sources.listing._MAX_HANDED_FOLDERS", handed)
    files = [
        write_delivery(tmp_path / "top" / "carrier" / f"day {day}", f"t{part}.csv")
        for day in range(48)
        for part in "12"
    ]
    (tmp_path / "top" / "empty").mkdir()
    files_df = list_files(spark, str(tmp_path))
    assert_rows(
        files_df.select("path", "size_bytes"),
        [(f"file:{file}", file.stat().st_size) for file in files],
    )
    partition_sizes = [
        row["count"]
        for row in files_df.select(F.spark_partition_id()).groupBy(1).count().collect()
    ]
    assert max(partition_sizes) <= len(files) / 3


def test_folder_symlinks_do_not_duplicate_or_omit_files(spark, tmp_path):
    landing = tmp_path / "landing"
    volume = tmp_path / "volume"
    linked_volume = tmp_path / "further"
    for folder in (landing / "july", volume, linked_volume):
        folder.mkdir(parents=True)
        (folder / "t1.csv").touch()
    symlinks = {
        landing / "latest": landing / "july",
        landing / "mounted": volume,
        volume / "on": linked_volume,
        linked_volume / "back": volume,
        tmp_path / "entrance": landing,
    }
    for link, target in symlinks.items():
        link.symlink_to(target)
    for root in (landing, tmp_path / "entrance"):
        expected = [
            (f"file:{root}/{folder}/t1.csv",)
            for folder in ("july", "mounted", "mounted/on")
        ]
        assert_rows(list_files(spark, str(root)).select("path"), expected)


def test_list_files_raises_on_missing_folder_and_accepts_single_file(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        list_files(spark, f"{tmp_path}/misspelled")
    file = write_delivery(tmp_path, "t1.csv")
    assert_rows(list_files(spark, str(file)).select("path"), [(f"file:{file}",)])


def test_recursive_and_non_recursive_listing(spark, tmp_path):
    write_delivery(tmp_path, "t1.csv", b"x" * 2048)
    (tmp_path / "top 100%.csv").write_bytes(b"abc")
    inventory_df = build_file_inventory(list_files(spark, str(tmp_path)))
    result_df = inventory_df.select(
        F.substring_index("path", "/", -1), "folder_files", "size_text"
    )
    assert_rows(result_df, [("top 100%.csv", 2, "3 bytes"), ("t1.csv", 1, "2.00 KB")])
    assert list_files(spark, str(tmp_path), recursive=False).count() == 1


def test_logs_are_read_as_utf8_or_latin1(spark, tmp_path):
    text = "continued\n2022-07-20 18:54:00|root|upload|ERROR|>café|closed\n"
    for encoding in ("utf-8", "latin-1"):
        (tmp_path / f"{encoding}.log").write_text(text, encoding)
    entries_df = parse_error_entries(read_log_files(spark, str(tmp_path))).select(
        "line_no", "logged_at", "detail"
    )
    assert_rows(entries_df, [(1, datetime(2022, 7, 20, 18, 54), ">café|closed")] * 2)


def test_hidden_and_compressed_logs_are_read(spark, tmp_path):
    (tmp_path / "_late").mkdir()
    names = ["a.log", "_b.log", ".c.log", "_late/d.log", "e.log.gz", "_f.log.gz"]
    for name in names:
        (tmp_path / name).write_bytes(
            (gzip.compress if name.endswith("gz") else bytes)(b"first\n\ncaf\xe9")
        )
    expected = [
        (f"file:{tmp_path}/{name}", *line)
        for name in names
        for line in enumerate(["first", "", "café"])
    ]
    assert_rows(read_log_files(spark, str(tmp_path)), expected)
    assert_rows(read_log_files(spark, f"{tmp_path}/_b.log"), expected[3:6])


def test_union_sheets_tags_rows_with_sheet_name(spark):
    sheets = {
        "Alpha": create_local_df(spark, [("1",)], "msisdn string"),
        "Beta": create_local_df(spark, [("x", "2")], "note string, msisdn string"),
    }
    assert_rows(union_sheets(sheets), [("1", "Alpha", None), ("2", "Beta", "x")])
