"""Shared Spark helpers for the corpus operators: Arrow UDFs, document keys and materialization."""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.filesystem import qualified
from feedworks.llm.arrays import get_bytes_and_offsets, iter_batch_slices
from feedworks.session import using_settings
from feedworks.sources.archives import path_to_uri, resolve
from feedworks.workspace import new_scratch_path, materialize_as_parquet

BATCH_BYTES = 4 * 1024**2
# Small enough for NumPy's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 256 * 1024
ROW_GROUP_OPTION = "parquet.block.row.count.limit"

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Batches = Iterator[pa.RecordBatch]


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with replacement characters."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(column, F.lit("")).cast("binary")


def document_key() -> Column:
    """Return ``doc_id``, falling back to a hash of the text (always at least 2**62) when it is null."""
    surrogate_key = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(1 << 62)
    return F.coalesce(F.col("doc_id").cast("bigint"), surrogate_key)


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in itertools.count()
        if (name := f"_{prefix}_{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    temp_col = unique_column_name(df, "struct")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def make_batch_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` with one Arrow array per input column.

    The UDF is marked non-deterministic only to stop Spark from re-evaluating it in every filter and projection that
    uses its result.
    """
    _set_default_batch_limit(spark)

    def apply_func(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    return F.arrow_udf(apply_func, return_type).asNondeterministic()


def make_streaming_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], Iterator[pa.Array]],
    return_type: str,
) -> Callable[[Column], Column]:
    """Create a single-column UDF like :func:`make_batch_udf`, where ``func`` yields a batch's large output in chunks."""
    _set_default_batch_limit(spark)

    def apply_func(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (chunk for batch in batches for chunk in func(batch))

    return F.arrow_udf(apply_func, return_type).asNondeterministic()


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create a :func:`make_batch_udf` UDF that passes a non-null text column to ``func``, ``slice_bytes`` at a time."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[row_slice])
                for row_slice in iter_text_slices(texts, slice_bytes)
            ]
        )

    return make_batch_udf(spark, apply_in_slices, return_type)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of ``texts``, each covering at most ``slice_bytes`` or a single oversized text."""
    return iter_batch_slices(get_bytes_and_offsets(texts)[1], slice_bytes)


def iter_text_chunks[Text: (str, bytes)](
    text: Text, separator: re.Pattern[Text], size: int = 0
) -> Iterator[Text]:
    """Split text after separators into chunks of about ``size`` (default ``SLICE_BYTES``) to bound per-chunk work."""
    start = 0
    while start < len(text):
        match = separator.search(text, start + (size or SLICE_BYTES))
        end = match.end() if match else len(text)
        yield text[start:end]
        start = end


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a bounded batch size."""
    _set_default_batch_limit(df.sparkSession)
    return df.mapInArrow(func, schema)


def materialize_to_storage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in shared storage and let Spark clean up the upstream shuffle files."""
    with using_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_as_parquet(df)


@dataclass(frozen=True)
class SideTable:
    """A table of any size that every task streams from shared storage, without ever loading it fully into memory."""

    folder: str

    @classmethod
    def write(cls, df: DataFrame, batch_rows: int) -> SideTable:
        """Write ``df`` as Parquet so that it is read back in batches of at most ``batch_rows`` rows."""
        folder = qualified(df.sparkSession, new_scratch_path(df.sparkSession, "side"))
        df.write.option(ROW_GROUP_OPTION, batch_rows).parquet(folder)
        return cls(folder)

    def batches(self, *columns: str) -> Batches:
        """Stream the table as record batches from within a task, reading only ``columns`` if any are given."""
        for file in iter_parquet_files(self.folder):
            for row_group in range(file.num_row_groups):
                yield from file.read_row_group(
                    row_group, list(columns) or None, use_threads=False
                ).to_batches()


def iter_parquet_files(folder: str) -> Iterator[pq.ParquetFile]:
    """Open and yield each Parquet file that Spark wrote to ``folder``, for use within a task.

    The path must include a URI scheme. A missing directory yields nothing.
    """
    filesystem, base_dir = resolve(path_to_uri(folder))
    for file_info in filesystem.get_file_info(
        fs.FileSelector(base_dir, allow_not_found=True)
    ):
        if file_info.extension == "parquet":
            with pq.ParquetFile(file_info.path, filesystem=filesystem) as parquet_file:
                yield parquet_file


def _set_default_batch_limit(spark: SparkSession) -> None:
    # Each task holds several off-heap copies of a batch, so lower Spark's 64 MB default unless the session sets a value.
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))
