"""List landed files as a DataFrame.

Spark's file index skips empty files and names that start with a dot or an underscore. Such deliveries must not be
dropped, so tasks list the folders directly. The traversal is breadth-first, and the folders found at each level are
redistributed for the next, which balances the work even when the directory tree is skewed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import UTC, datetime, timedelta
from fnmatch import fnmatchcase
from itertools import batched
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks import filesystem
from feedworks.frames import (
    create_local_df,
    rows_if_few,
    get_shuffle_partitions,
    union_by_name,
)
from feedworks.functions.numbers import format_byte_size
from feedworks.sources.archives import path_to_uri, resolve
from feedworks.workspace import checkpoint

# The only names excluded by default: the marker, metadata and temporary files and folders of Spark and Hadoop.
JOB_MARKER_PATTERNS = (
    "_SUCCESS",
    "_temporary",
    "_spark_metadata",
    ".spark-staging-*",
    ".*.crc",
    "*._COPYING_",
)

FILE_LISTING_SCHEMA = (
    "path string, location string, size_bytes bigint, landed_at timestamp_ntz"
)

_FILE_LISTING_ARROW_FIELDS = {
    "path": pa.string(),
    "location": pa.string(),
    "size_bytes": pa.int64(),
    "landed_at": pa.timestamp("us"),
}
_ENTRIES_PER_BATCH = 10_000
# A level with at most this many folders is distributed from the driver to avoid a shuffle.
_MAX_HANDED_FOLDERS = 1000


def list_files(
    spark: SparkSession,
    folder: str,
    recursive: bool = True,
    ignored: Sequence[str] = JOB_MARKER_PATTERNS,
) -> DataFrame:
    """List the files in a folder as ``path``, ``location`` (URI), ``size_bytes`` and ``landed_at`` (UTC).

    No file is opened. Files and folders whose name matches an ``ignored`` pattern are skipped, as are subfolders
    deleted during the listing. A symlink to a folder is followed only if it points outside the directory trees it was
    reached through, so a link such as ``latest`` produces no duplicates. If ``folder`` is a file, only that file is
    listed. The direct children of a folder are listed by a single task, because file systems cannot split a listing.
    """
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(folder)
    root = filesystem.qualified(spark, folder)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        entries = (
            entry
            for path in paths
            for entry in _entries(root, path, ignored, recursive)
        )
        for entry_batch in batched(entries, _ENTRIES_PER_BATCH):
            yield pa.record_batch(
                list(zip(*entry_batch)), pa.schema(_FILE_LISTING_ARROW_FIELDS)
            )

    level_dfs = []
    folders_df = create_local_df(spark, [(root,)], "path string")
    while folders_df is not None:
        level_dfs.append(
            checkpoint(folders_df.mapInArrow(list_folders, FILE_LISTING_SCHEMA))
        )
        folders_df = (
            _repartition_folders(
                level_dfs[-1].filter("size_bytes is null").select("path")
            )
            if recursive
            else None
        )
    return union_by_name(level_dfs).filter("size_bytes is not null")


def list_stable_files(
    spark: SparkSession,
    folder: str,
    quiet_seconds: float,
    ignored: Sequence[str] = JOB_MARKER_PATTERNS,
) -> DataFrame:
    """Like :func:`list_files`, but skip files modified in the last ``quiet_seconds``, which may still be uploading.

    Files dated more than ``quiet_seconds`` in the future are included, as their timestamp does not indicate an upload.
    """
    quiet_period = timedelta(seconds=quiet_seconds)
    started_at = datetime.now(UTC)
    files_df = list_files(spark, folder, ignored=ignored)
    lower_bound, upper_bound = (
        f"timestamp_ntz'{ts:%F %T.%f}'"
        for ts in (started_at - quiet_period, datetime.now(UTC) + quiet_period)
    )
    return (
        files_df.filter(f"landed_at not between {lower_bound} and {upper_bound}")
        if quiet_period
        else files_df
    )


def build_file_inventory(files_df: DataFrame) -> DataFrame:
    """Add ``folder``, ``folder_files`` (its recursive file count) and ``size_text`` to ``path, size_bytes`` rows."""
    with_folder_df = files_df.withColumn(
        "folder", F.regexp_extract("path", r"(?s)\A(.*)/", 1)
    )
    folder_counts_df = (
        with_folder_df.groupBy("folder")
        .count()
        .selectExpr("*", "explode(sequence(1, size(split(folder, '/')))) as depth")
        .groupBy(F.expr("substring_index(folder, '/', depth)").alias("folder"))
        .agg(F.sum("count").alias("folder_files"))
    )
    size_text = format_byte_size(F.col("size_bytes")).alias("size_text")
    return with_folder_df.join(folder_counts_df, "folder").select(
        *with_folder_df.columns, "folder_files", size_text
    )


def _repartition_folders(folders_df: DataFrame) -> DataFrame | None:
    """Distribute the next level's folders across partitions, or return ``None`` if there are none."""
    collected_rows = rows_if_few(folders_df, _MAX_HANDED_FOLDERS)
    if collected_rows is None:
        return folders_df.repartition(get_shuffle_partitions(folders_df))
    return (
        create_local_df(folders_df.sparkSession, collected_rows, folders_df.schema)
        if collected_rows
        else None
    )


def _entries(
    root: str, folder: str, ignored: Sequence[str], recursive: bool
) -> Iterator[tuple]:
    """Yield a row per file and a row with a null size per subfolder. If there is only one subfolder, recurse into it."""
    file_system, folder_path = resolve(path_to_uri(folder))
    if (path_info := file_system.get_file_info(folder_path)).is_file:
        yield _build_file_row(folder, path_info)
        return
    subfolders = []
    for entry in file_system.get_file_info(
        fs.FileSelector(folder_path, allow_not_found=True)
    ):
        if any(fnmatchcase(entry.base_name, pattern) for pattern in ignored):
            continue
        path = f"{folder.rstrip('/')}/{entry.base_name}"
        if entry.is_file:
            yield _build_file_row(path, entry)
        elif (
            entry.type == fs.FileType.Directory
            and recursive
            and not _is_redundant_symlink(root, entry.path)
        ):
            subfolders.append(path)
    if len(subfolders) == 1:
        yield from _entries(root, subfolders[0], ignored, recursive)
    else:
        yield from ((path, None, None, None) for path in subfolders)


def _is_redundant_symlink(root: str, subfolder: str) -> bool:
    """Check whether a subfolder of a ``file:`` root resolves to a folder that the listing already covers."""
    if not root.startswith("file:"):
        return False
    subfolder_path = Path(subfolder)
    root_path = resolve(path_to_uri(root))[1]
    real_path = subfolder_path.resolve()
    ancestors = [
        parent.resolve()
        for parent in subfolder_path.parents
        if parent.is_relative_to(root_path)
    ]
    return real_path in ancestors or (
        subfolder_path.is_symlink() and any(map(real_path.is_relative_to, ancestors))
    )


def _build_file_row(path: str, file_info: fs.FileInfo) -> tuple:
    return path, path_to_uri(path), file_info.size, file_info.mtime.replace(tzinfo=None)
