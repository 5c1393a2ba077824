"""SparkSession configuration and concurrent job execution."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings for stages that apply dozens of string transformations to every row.
REQUIRED_SETTINGS = {
    # The JVM does not JIT-compile methods over 8,000 bytes, so fall back to smaller per-operator codegen above that.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # JVM upper/lower case conversion is several times faster than ICU's. Title casing is not affected.
    "spark.sql.icu.caseMappings.enabled": "false",
}

DEFAULT_SETTINGS = {
    **REQUIRED_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # By default a limit scans one partition and scales up job by job, but the whole table nearly always fits the limit.
    "spark.sql.limit.initialNumPartitions": "16",
    # Streaming state holds one row per phone number, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A load reuses a few hundred generated classes in every batch, which exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column operation dominates planning time for wide feeds.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "feedworks",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with :data:`DEFAULT_SETTINGS`, extended or overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping any that are already set on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def run_concurrently[Key, Value, Result](
    spark: SparkSession,
    func: Callable[[Key, Value], Result],
    items: Mapping[Key, Value],
) -> dict[Key, Result]:
    """Run independent Spark actions in a thread pool, to overlap planning with execution and use idle cores.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(func), key, item)
            for key, item in items.items()
        }
    return {key: future.result() for key, future in futures.items()}
