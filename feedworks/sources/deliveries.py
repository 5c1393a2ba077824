"""Open deliveries and read the lines of the data files they contain.

A delivery is a plain file or a zip, gz or bz2 archive; gz and bz2 archives hold either a single file or a tarball. Each
data file starts with a header, and ``row_no`` is the zero-based index of the lines after it. Lines retain their
original bytes, regardless of encoding.

A sender that splits files into parts can opt in to the ``numbered`` format: every line is then prefixed with its row
number and a tab, and the header with ``row_no`` and a tab.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedworks.frames import (
    materialize,
    repartition_small_scan,
    union_by_name,
    broadcast_or_checkpoint,
)
from feedworks.functions.numbers import isin_integers
from feedworks.functions.text import regexp_extract_or_null
from feedworks.sources.archives import (
    ARCHIVE_READ_ERRORS,
    encode_raw_line,
    is_tarball,
    list_member_names,
    open_member,
    stored_bytes,
)
from feedworks.sources.tables import read_table
from feedworks.sources.text import MAX_SPLIT_FILES, member_key, read_listed_text
from feedworks.sources.unpacking import (
    SPLIT_BYTES,
    read_unpacked,
    unpack_members,
    unpack_tarballs,
)

STATUS_READ = "read"
STATUS_UNSUPPORTED = "unsupported"
STATUS_UNREADABLE = "unreadable"
NUMBERED_HEADER_PREFIX = "row_no\t"

_UNSUPPORTED_FORMATS = ("rar", "7z")
# Temporary status of a tarball that has not been unpacked yet.
_TARBALL_STATUS = "tarball"
_MEMBER_SCHEMA = (
    "status string, member_no int, member string, header string, stored_bytes bigint"
)
_MAX_PUSHDOWN_FILES = 10_000


class DeliverySource(Protocol):
    """The interface through which the loader reads delivered data files."""

    @property
    def listing(self) -> DataFrame:
        """The file listing: ``feed, path, landed_at`` and, if known, ``file_id, file_name, configured_month``."""

    def open(self, listing_df: DataFrame) -> DataFrame:
        """Return one row per data file in the given listing rows, with its ``status`` and ``header``."""

    def lines(self, files_df: DataFrame) -> DataFrame:
        """Expand opened files to one row per line after the header, adding ``row_no`` and ``line``."""


@dataclass(frozen=True)
class LandedFileSource:
    """Deliveries stored in a file system, at the URIs in the listing's ``location`` column."""

    listing: DataFrame
    numbered: bool = False

    def open(self, listing_df: DataFrame) -> DataFrame:
        return open_deliveries(listing_df, self.numbered)

    def lines(self, files_df: DataFrame) -> DataFrame:
        return read_lines(files_df, self.numbered, costly=True)


@dataclass(frozen=True)
class StoredLines:
    """Deliveries that were unpacked into a table of ``files`` and a table of ``file_id, row_no, line`` rows."""

    files: DataFrame
    rows: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> StoredLines:
        """Create a source from the ``feed_files`` and ``feed_lines`` tables in ``data_dir``."""
        return cls(
            read_table(spark, data_dir, "feed_files"),
            read_table(spark, data_dir, "feed_lines"),
        )

    @property
    def listing(self) -> DataFrame:
        return self.files.withColumnRenamed("import_month", "configured_month")

    def open(self, listing_df: DataFrame) -> DataFrame:
        return listing_df.withColumn("status", F.lit(STATUS_READ))

    def lines(self, files_df: DataFrame) -> DataFrame:
        files_df = broadcast_or_checkpoint(files_df)
        # Push a short list of file IDs down to the scan so that it skips the row groups of all other files.
        file_ids = [
            row.file_id
            for row in files_df.select("file_id").take(_MAX_PUSHDOWN_FILES + 1)
        ]
        lines_df = (
            self.rows
            if len(file_ids) > _MAX_PUSHDOWN_FILES
            else self.rows.where(isin_integers("file_id", file_ids))
        )
        return repartition_small_scan(lines_df, "file_id", "row_no").join(
            files_df, "file_id"
        )


def detect_delivery_format(path: Column | str) -> Column:
    """Return ``zip``, ``gz``, ``bz2``, ``rar`` or ``7z`` based on the file extension, otherwise ``plain``."""
    return F.coalesce(
        regexp_extract_or_null(path, r"\.(zip|gz|bz2|rar|7z)\z"), F.lit("plain")
    )


def open_deliveries(
    listing_df: DataFrame, numbered: bool = False, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Return one row per data file at each listed ``location``, with its ``format``, ``member`` name and ``header``.

    Archives are unpacked up front with :func:`unpack_members` so that corruption does not surface midway through a
    load; ``unpacked`` holds the output location. An archive that cannot be read in full yields a single row with
    ``status`` unsupported or unreadable, and does not affect other deliveries.
    """
    files_df = listing_df.withColumn("format", detect_delivery_format("location"))
    schema = StructType([*files_df.schema, *StructType.fromDDL(_MEMBER_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            member_rows = [
                row | member
                for row in batch.to_pylist()
                for member in _inspect_members(row["location"], row["format"])
            ]
            yield pa.RecordBatch.from_pylist(member_rows, arrow_schema)

    members_df = _unpack_archive_members(
        materialize(files_df.mapInArrow(inspect_batches, schema)), split_bytes
    ).drop("stored_bytes")
    members_df = _expand_tarballs(members_df)
    return (
        members_df.withColumn(
            "header", F.regexp_replace("header", f"^{NUMBERED_HEADER_PREFIX}", "")
        )
        if numbered
        else members_df
    )


def read_lines(
    members_df: DataFrame,
    numbered: bool = False,
    costly: bool = False,
    max_split_files: int = MAX_SPLIT_FILES,
) -> DataFrame:
    """Expand the readable rows of :func:`open_deliveries` to one row per data line, adding ``row_no`` and ``line``.

    ``numbered`` input also gets a ``fault`` column: a line without a valid row number is kept intact, flagged as
    ``bad_row_no`` and assigned a negative ``row_no`` hashed from its text. Set ``costly`` when downstream per-line
    processing is expensive, so that even a small input is repartitioned across all cores.
    """
    members_df = materialize(
        members_df.where(F.col("status") == STATUS_READ).select(
            "*", member_key("member_no")
        )
    )
    plain_df = members_df.where("unpacked is null")
    archived_df = members_df.where("unpacked is not null")
    line_dfs = []
    if not archived_df.isEmpty():
        line_dfs.append(read_unpacked(archived_df))
    if not (line_dfs and plain_df.isEmpty()):
        line_dfs.append(
            read_listed_text(plain_df, not numbered, costly, max_split_files)
        )
    rows_df = (
        union_by_name(line_dfs)
        .where("line_no is distinct from 0")
        .selectExpr("_member", "line_no - 1 as row_no", "line")
    )
    lines_df = rows_df.join(broadcast_or_checkpoint(members_df), "_member").drop(
        "_member"
    )
    return _parse_embedded_row_numbers(lines_df) if numbered else lines_df


def compute_line_statistics(members_df: DataFrame) -> DataFrame:
    """Count the lines, distinct lines and characters of opened deliveries per ``path`` and ``file_name``.

    The metrics are null for a delivery that was not read.
    """
    members_df = materialize(members_df)
    group_columns = ["path", "file_name", "format", "status"]
    line_counts_df = read_lines(members_df).groupBy(*group_columns, "line").count()

    def null_unless_read(metric: Column) -> Column:
        return F.when(F.col("status") == STATUS_READ, F.zeroifnull(metric))

    return (
        union_by_name([line_counts_df, members_df.select(*group_columns)])
        .groupBy(*group_columns)
        .agg(
            null_unless_read(F.sum("count")).alias("line_count"),
            null_unless_read(F.count("line")).alias("distinct_lines"),
            null_unless_read(F.sum(F.col("count") * F.length("line"))).alias(
                "characters"
            ),
        )
    )


def _unpack_archive_members(members_df: DataFrame, split_bytes: int) -> DataFrame:
    """Add the ``unpacked`` column, and collapse any archive with a corrupt member to a single unreadable row."""
    is_archived = (F.col("status") == STATUS_READ) & (F.col("format") != "plain")
    if members_df.where(is_archived).isEmpty():
        return members_df.withColumn("unpacked", F.lit(None).cast("string"))
    unpacked_df = unpack_members(members_df.where(is_archived), split_bytes)
    is_corrupt = F.bool_or(is_archived & F.isnull("unpacked")).over(
        Window.partitionBy("location")
    )
    member_columns = {
        name: F.when(~F.col("_damaged"), F.col(name))
        for name in ("member_no", "member", "header", "unpacked")
    }
    return materialize(
        members_df.select("*", member_key("member_no"))
        .join(unpacked_df, "_member", "left")
        .withColumn("_damaged", is_corrupt)
        .where("not _damaged or member_no = 0")
        .withColumns(
            {
                **member_columns,
                "status": F.when(F.col("_damaged"), STATUS_UNREADABLE).otherwise(
                    F.col("status")
                ),
            }
        )
        .drop("_member", "_damaged")
    )


def _expand_tarballs(members_df: DataFrame) -> DataFrame:
    """Replace each tarball row with one row per member file, or with a single unreadable row if unpacking fails."""
    tarballs_df = members_df.where(F.col("status") == _TARBALL_STATUS)
    if tarballs_df.isEmpty():
        return members_df
    unpacked_df = unpack_tarballs(tarballs_df)
    expanded_df = tarballs_df.drop(*unpacked_df.drop("location").columns).join(
        unpacked_df, "location", "left"
    )
    status = F.nvl2("unpacked", F.lit(STATUS_READ), F.lit(STATUS_UNREADABLE))
    return materialize(
        members_df.where(F.col("status") != _TARBALL_STATUS).unionByName(
            expanded_df.withColumn("status", status)
        )
    )


def _parse_embedded_row_numbers(lines_df: DataFrame) -> DataFrame:
    has_row_no = F.col("line").rlike(r"\A[0-9]{1,18}\t")
    fallback_row_no = F.xxhash64("line").bitwiseOR(-(1 << 63))
    return lines_df.where(
        f"line not in ('', header, '{NUMBERED_HEADER_PREFIX}' || header)"
    ).withColumns(
        {
            "row_no": F.when(
                has_row_no, F.expr(r"bigint(substring_index(line, '\t', 1))")
            ).otherwise(fallback_row_no),
            "line": F.when(
                has_row_no, F.expr(r"substring(line, instr(line, '\t') + 1)")
            ).otherwise(F.col("line")),
            "fault": F.when(~has_row_no, "bad_row_no"),
        }
    )


def _inspect_members(location: str, file_format: str) -> list[dict]:
    if file_format in _UNSUPPORTED_FORMATS:
        return [{"status": STATUS_UNSUPPORTED}]
    try:
        if is_tarball(location, file_format):
            return [{"status": _TARBALL_STATUS}]
        names = list_member_names(location, file_format)
        members = [
            _member(location, file_format, member_no, name)
            for member_no, name in enumerate(names)
        ]
    except ARCHIVE_READ_ERRORS:
        members = []
    return members or [{"status": STATUS_UNREADABLE}]


def _member(location: str, file_format: str, member_no: int, name: str) -> dict:
    with open_member(location, file_format, member_no) as text_stream:
        header = encode_raw_line(text_stream.readline()).decode(errors="replace")
    size = None if file_format == "plain" else stored_bytes(location)
    return {
        "status": STATUS_READ,
        "member_no": member_no,
        "member": name,
        "header": header,
        "stored_bytes": size,
    }
