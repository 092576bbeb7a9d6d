"""SparkSession setup, with helpers for configuration, caching and concurrent actions."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")
_SETTINGS_LOCK = threading.Lock()

# Services apply these to their own queries, regardless of which session starts them.
THROUGHPUT_SETTINGS = {
    # Parquet stores statistics for this timestamp type, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM does not JIT-compile methods above this size, and the code generated to validate all topics exceeds it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
# None of these affect results; they only improve performance or make output easier to read.
RECOMMENDED_SETTINGS = {
    **THROUGHPUT_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def is_local(master: str) -> bool:
    """Return whether the master URL selects single-process local mode."""
    return master.split("[")[0] == "local"


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("swipeguard")
    if master:
        builder = builder.master(master)
    spark = builder.config(
        map={**RECOMMENDED_SETTINGS, **(overrides or {})}
    ).getOrCreate()
    if is_local(spark.sparkContext.master):
        # In local mode, one partition per core is enough, and the driver lists files faster than a Spark job.
        for key, value in (
            ("spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism),
            ("spark.sql.sources.parallelPartitionDiscovery.threshold", 4096),
        ):
            spark.conf.set(key, spark.conf.get(key, None) or value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def state_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. If it is unset in local mode, use the default parallelism."""
    is_unset = spark.conf.get("spark.sql.shuffle.partitions", None) is None
    sc = spark.sparkContext
    return (
        sc.defaultParallelism
        if is_unset and is_local(sc.master)
        else get_shuffle_partitions(spark)
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def call_with_settings(
    spark: SparkSession, values: Mapping[str, str], func: Callable[[], Result]
) -> Result:
    """Call ``func`` under a lock with session settings temporarily overridden.

    Intended for short calls that snapshot the session's settings, such as starting a streaming query.
    """
    with _SETTINGS_LOCK, settings(spark, values):
        return func()


@contextmanager
def cached(rows: DataFrame, keep_partitioning: bool = False) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within the block. Lineage is preserved, so lost partitions can be recomputed.

    Unless ``keep_partitioning`` is set, adaptive query execution may still rebalance the final shuffle.
    """
    aqe_settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": str(
            not keep_partitioning
        )
    }
    call_with_settings(rows.sparkSession, aqe_settings, rows.persist)
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, and wait for all of them even if one fails."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(inherit_job_group(action)) for action in actions]
    return [future.result() for future in futures]
