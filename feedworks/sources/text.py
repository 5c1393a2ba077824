"""Read plain text files in parallel splits while preserving the original line numbers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.filesystem import escape_glob
from feedworks.frames import (
    repartition_small_scan,
    create_local_df,
    get_shuffle_partitions,
    union_by_name,
    broadcast_or_checkpoint,
)
from feedworks.sources.archives import read_line_blocks

# Spark's text reader needs its paths collected on the driver. Files beyond this limit are each read by a single task.
MAX_SPLIT_FILES = 20_000

_MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"


def uri_to_path(location: Column | str) -> Column:
    """Decode a URI into the path format that Spark's readers accept."""
    return F.url_decode(
        F.replace(
            F.replace(location, F.lit(":///"), F.lit(":/")), F.lit("+"), F.lit("%2B")
        )
    )


def member_key(member_no: Column | str | None = None) -> Column:
    """Return ``_member``, a hash key for one data file at ``location``. Defaults to the first (or only) member."""
    return F.xxhash64(
        uri_to_path("location"), F.lit(0) if member_no is None else member_no
    ).alias("_member")


def is_visible_to_spark(location: Column | str) -> Column:
    """Check whether Spark's readers treat a file as data. They skip names with a leading ``.`` or ``_``, or a ``._COPYING_`` suffix."""
    return ~uri_to_path(location).rlike(r"/[._][^/]*\z|\._COPYING_\z")


def read_listed_text(
    files_df: DataFrame,
    with_line_numbers: bool = True,
    repartition: bool = False,
    max_split_files: int = MAX_SPLIT_FILES,
) -> DataFrame:
    """Read the files listed as ``location, format``, including hidden ones, into :func:`member_key`, ``line_no`` and ``line``.

    If ``with_line_numbers`` is false, ``line_no`` may be null, which saves a scan. Set ``repartition`` to spread even
    a small input across all cores ahead of expensive per-line processing.
    """
    spark = files_df.sparkSession
    files_df = files_df.select("location", "format", member_key())
    splittable_files = (
        files_df.filter(is_visible_to_spark("location"))
        .select("_member", uri_to_path("location"))
        .take(max_split_files)
    )
    if len(splittable_files) < max_split_files:
        unsplittable_df = files_df.filter(~is_visible_to_spark("location"))
    else:
        unsplittable_df = files_df.join(
            F.broadcast(
                create_local_df(spark, splittable_files, "_member long, path string")
            ),
            "_member",
            "anti",
        )

    dfs = []
    if paths := sorted({path for _, path in splittable_files}):
        lines_df = (
            read_numbered_text(spark, paths)
            if with_line_numbers
            else read_text(spark, paths)
        )
        lines_df = lines_df.select(
            member_key(),
            "line_no" if with_line_numbers else F.expr("bigint(null) as line_no"),
            "line",
        )
        dfs.append(
            repartition_small_scan(lines_df, "line_no", "line")
            if repartition
            else lines_df
        )
    if not (paths and unsplittable_df.isEmpty()):
        dfs.append(_read_unsplittable_files(unsplittable_df))
    return union_by_name(dfs)


def read_text(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files or folders into ``location`` (file URI), ``split`` (byte offset of the split) and ``line``."""
    lines_df = spark.read.text(
        [escape_glob(path) for path in paths], recursiveFileLookup=True
    )
    return lines_df.selectExpr(
        "_metadata.file_path as location",
        "_metadata.file_block_start as split",
        "value as line",
    )


def read_numbered_text(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read text files into ``location, line_no, line``, numbering each file's lines from 0.

    The first scan counts the lines in each split. The second adds the line count of the file's preceding splits to
    the position within the split, which avoids shuffling the lines.
    """
    scan_df = read_text(_create_fixed_split_session(spark), paths)
    # A scan uses the split settings of the session that created it. The union rebinds it to the caller's session.
    lines_df = (
        create_local_df(spark, [], scan_df.schema)
        .union(scan_df)
        .withColumn("position", F.monotonically_increasing_id())
    )
    preceding_lines = F.sum("lines").over(
        Window.partitionBy("location").orderBy("split")
    ) - F.col("lines")
    offsets_df = (
        lines_df.groupBy("location", "split")
        .agg(F.count("*").alias("lines"), F.min("position").alias("first_position"))
        .select(
            "location",
            "split",
            (preceding_lines - F.col("first_position")).alias("shift"),
        )
    )
    joined_df = lines_df.join(
        broadcast_or_checkpoint(offsets_df), ["location", "split"]
    )
    return joined_df.selectExpr("location", "position + shift as line_no", "line")


def _create_fixed_split_session(spark: SparkSession) -> SparkSession:
    """Create a session with deterministic file splits. By default, split size depends on the number of live executors."""
    session = spark.newSession()
    settings = {_MIN_SPLITS_SETTING: spark.sparkContext.defaultParallelism}
    settings |= {
        name: value
        for name, value in spark.conf.getAll.items()
        if name.startswith("spark.sql.files.")
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def _read_unsplittable_files(files_df: DataFrame) -> DataFrame:
    """Read each file in a single task, then repartition its lines in blocks to parallelize downstream processing."""
    num_partitions = get_shuffle_partitions(files_df)
    return (
        files_df.repartition(num_partitions, "_member")
        .dropDuplicates(["_member"])
        .mapInArrow(_read_blocks, "_member bigint, first bigint, lines array<binary>")
        .repartition(num_partitions, "_member", "first")
        .selectExpr("_member", "first", "posexplode(lines) as (place, line)")
        .selectExpr("_member", "first + place as line_no", "string(line) as line")
    )


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in (row for batch in batches for row in batch.to_pylist()):
        first_line_no = 0
        for block in read_line_blocks(file["location"], file["format"], 0):
            lines = block.split(b"\n")
            yield pa.record_batch(
                {
                    "_member": [file["_member"]],
                    "first": [first_line_no],
                    "lines": [lines],
                }
            )
            first_line_no += len(lines)
