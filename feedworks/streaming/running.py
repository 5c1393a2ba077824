"""Run streaming queries, either indefinitely or until all available data is processed."""

from __future__ import annotations

from threading import Lock

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_QUERY_START_LOCK = Lock()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_folder: str,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint.

    ``state_partitions`` cannot be changed after the first run. Each partition writes files in every micro-batch, so
    choose it according to the size of the state. It defaults to the session's number of shuffle partitions.
    """
    with _QUERY_START_LOCK:
        original_partitions = spark.conf.get(_PARTITIONS_SETTING)
        spark.conf.set(_PARTITIONS_SETTING, state_partitions or original_partitions)
        try:
            return writer.option("checkpointLocation", checkpoint_folder).start()
        finally:
            spark.conf.set(_PARTITIONS_SETTING, original_partitions)


def process_available_data(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_folder: str,
    state_partitions: int | None = None,
) -> None:
    """:func:`start` the query, process all available data, and stop."""
    start(
        spark, writer.trigger(availableNow=True), checkpoint_folder, state_partitions
    ).awaitTermination()
