"""Column enrichment with a user-supplied batch function, where one bad value does not fail its whole batch.

The function may be slow, billed or intermittently unavailable, like an address service. Its response to each input,
a value or a rejection, is therefore cached in a table, so no task or later run requests that input again. The repair
hook and default are applied on read, so they can change without invalidating the cache. Failures are never cached.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedworks import filesystem
from feedworks.frames import get_shuffle_partitions
from feedworks.operators.joins import lookup_join
from feedworks.workspace import checkpoint

BatchFunction = Callable[[list[str]], Sequence[Any]]


class ServiceUnavailableError(RuntimeError):
    """The function raised an error other than a rejection. Earlier responses are cached, so a rerun resumes."""


@dataclass(frozen=True)
class CachedBatchFunction:
    """Wraps a ``function`` that maps a list of strings to one ``value_type`` value each, with a cache in ``folder``.

    The function rejects a whole batch by raising one of ``refusals``; any other exception is treated as an outage. It
    receives at most ``batch_size`` strings per call, from at most ``callers`` concurrent tasks (by default one per
    shuffle partition). The cache key is the SHA-256 of the input. Use a new folder when the function's output changes.
    """

    function: BatchFunction
    value_type: str
    folder: str
    batch_size: int = 500
    refusals: tuple[type[Exception], ...] = (ValueError,)
    callers: int | None = None

    def __post_init__(self):
        if self.batch_size < 1:
            raise ValueError("batch_size must be positive")

    def enrich(
        self,
        df: DataFrame,
        column: str,
        repair: Callable[[Column], Column] | None = None,
        default: Any = None,
    ) -> DataFrame:
        """Add ``value``, the function's result for ``column``, and ``outcome``, how that result was obtained.

        A rejected batch is retried value by value (``direct``), a rejected value is retried once after ``repair``
        (``repaired``), and anything still rejected gets the ``default``. Null and empty strings are ``skipped``. Raises
        :class:`ServiceUnavailableError` unless every input was either accepted or rejected.
        """
        inputs = (
            df.select(F.col(column).alias("text"))
            .where("text != ''")
            .distinct()
            .persist()
        )
        try:
            results = checkpoint(self._results(inputs, repair, default))
        finally:
            inputs.unpersist()
        joined = lookup_join(
            df.withColumn("_digest", _digest(column)), results, ["_digest"], "left"
        )
        new_columns = {
            "value": F.col("_value"),
            "outcome": F.coalesce("_outcome", F.lit("skipped")),
        }
        return joined.withColumns(new_columns).drop(*results.columns)

    def answers(self, inputs: DataFrame) -> DataFrame:
        """Return ``digest, accepted, value`` per distinct ``text``, calling the function only for cache misses."""
        spark = inputs.sparkSession
        requests = inputs.select(_digest("text").alias("digest"), "text").distinct()
        cache_misses = requests.join(self._stored(spark), "digest", "left_anti")
        schema = StructType.fromDDL(f"{self._columns}, failure string")
        arrow_schema = to_arrow_schema(schema)
        repartitioned = cache_misses.repartition(
            self.callers or get_shuffle_partitions(inputs)
        )
        responses = checkpoint(
            repartitioned.mapInArrow(
                lambda batches: self._ask_all(batches, arrow_schema), schema
            )
        )
        response_count, failure = responses.agg(
            F.count("digest"), F.min("failure")
        ).first()
        if response_count:
            responses.where("failure is null").drop("failure").write.parquet(
                f"{self.folder}/{uuid.uuid4().hex}"
            )
        if failure:
            raise ServiceUnavailableError(
                f"the function failed with {failure}; {response_count} new answers were stored"
            )
        # Deduplicate, because concurrent runs may have cached the same input.
        return checkpoint(
            self._stored(spark)
            .join(requests, "digest", "left_semi")
            .dropDuplicates(["digest"])
        )

    def _results(
        self, inputs: DataFrame, repair: Callable[[Column], Column] | None, default: Any
    ) -> DataFrame:
        """Return ``_digest, _value, _outcome`` for each row of ``inputs``, which must be distinct."""
        responses = self.answers(inputs)
        rejected = inputs.withColumn("digest", _digest("text")).join(
            responses.where("not accepted"), "digest", "left_semi"
        )
        repaired_text = repair(F.col("text")) if repair else F.lit(None).cast("string")
        retries = rejected.select("digest", repaired_text.alias("text")).where(
            "text != ''"
        )
        retry_responses = (
            self.answers(retries)
            .where("accepted")
            .selectExpr("digest as retry", "value as repaired_value")
        )
        recovered = retries.select("digest", _digest("text").alias("retry")).join(
            retry_responses, "retry"
        )

        is_direct = F.col("accepted")
        is_repaired = F.isnotnull("retry")
        value = F.when(is_direct, F.col("value")).when(
            is_repaired, F.col("repaired_value")
        )
        return responses.join(recovered, "digest", "left").select(
            F.col("digest").alias("_digest"),
            value.otherwise(F.lit(default).cast(self.value_type)).alias("_value"),
            F.when(is_direct, "direct")
            .when(is_repaired, "repaired")
            .otherwise("default")
            .alias("_outcome"),
        )

    @property
    def _columns(self) -> str:
        return f"digest string, accepted boolean, value {self.value_type}"

    def _stored(self, spark: SparkSession) -> DataFrame:
        filesystem.make_directory(spark, self.folder)
        reader = spark.read.schema(self._columns).option("recursiveFileLookup", True)
        return reader.parquet(filesystem.escape_glob(self.folder))

    def _ask_all(
        self, batches: Iterator[pa.RecordBatch], schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        """Yield the responses for one partition. On an outage, stop calling and report the failure in a final row."""
        requests = (request for batch in batches for request in batch.to_pylist())
        for request_batch in batched(requests, self.batch_size):
            responses, failure = [], None
            try:
                for response in self._ask(request_batch):
                    responses.append(response)
            except Exception as error:
                # Record only the exception type, since the message may contain input data.
                failure = type(error).__name__
            yield pa.RecordBatch.from_pylist(responses, schema)
            if failure:
                yield pa.RecordBatch.from_pylist([{"failure": failure}], schema)
                return

    def _ask(self, requests: tuple[dict, ...]) -> Iterator[dict]:
        try:
            values = self.function([request["text"] for request in requests])
        except self.refusals:
            if len(requests) == 1:
                yield {"digest": requests[0]["digest"], "accepted": False}
            else:
                yield from (
                    response
                    for request in requests
                    for response in self._ask((request,))
                )
        else:
            pairs = list(zip(requests, values, strict=True))
            yield from (
                {"digest": request["digest"], "accepted": True, "value": value}
                for request, value in pairs
            )


def _digest(column: str) -> Column:
    return F.sha2(column, 256)
