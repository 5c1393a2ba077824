"""Directory metadata and small-file I/O via the session's Hadoop FileSystem API. Nothing here deletes files."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualified(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified. A catalog would resolve a relative path against its own directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, directory: str) -> list[str]:
    """List the sorted entry names in ``directory`` (empty if it is missing), fetching them in a single Py4J call."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = (
        _get_java_class(spark, "scala.collection.immutable.ArraySeq")
        .unsafeWrapArray(paths)
        .mkString("\0")
    )
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0") if path)


def get_modification_times(spark: SparkSession, directory: str) -> dict[str, float]:
    """Map each entry name in ``directory`` to its modification time, in seconds since the epoch."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    return {
        status.getPath().getName(): status.getModificationTime() / 1000
        for status in fs.listStatus(hadoop_path)
    }


def list_input_files(df: DataFrame) -> list[str]:
    """Return ``inputFiles`` without a Py4J call per file. The paths are URIs, so a space is a safe delimiter."""
    joined_paths = df.sparkSession._jvm.org.apache.hadoop.util.StringUtils.join(
        " ", df._jdf.inputFiles()
    )
    return joined_paths.split(" ") if joined_paths else []


def make_directory(spark: SparkSession, directory: str) -> None:
    """Create ``directory`` and any missing parents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating its parent directory if needed."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def create_file_if_absent(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a file and its parent directory. The first writer wins.

    The file is written to a unique staging directory that is then renamed, so readers never see a partial file. A
    rename cannot replace a non-empty directory; the staging directory ends up nested inside it, which is harmless.
    """
    directory, _, filename = path.rpartition("/")
    staging_dir = f"{directory}.{uuid.uuid4().hex}"
    write_text(spark, f"{staging_dir}/{filename}", text)
    fs, target_path = _resolve_hadoop_path(spark, directory)
    fs.rename(_resolve_hadoop_path(spark, staging_dir)[1], target_path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_java_class(spark: SparkSession, class_name: str):
    """Look up a class by its fully qualified name, which takes one Py4J call instead of one per name segment."""
    return getattr(spark._jvm, class_name)
