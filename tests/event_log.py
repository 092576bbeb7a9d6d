"""Collect Spark execution metrics from an event log recorded for the duration of a single call."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession

LARGE_STAGE_ROWS = 2000


class ExecutionMetrics(NamedTuple):
    """``largest_share`` measures skew: the largest task's share of any stage with ``LARGE_STAGE_ROWS`` or more shuffled rows."""

    jobs: int
    rows_read: int
    rows_shuffled: int
    largest_share: float
    bytes_shuffled: int


def _largest_task_share(task_end_events: list[dict]) -> float:
    row_counts_by_stage = defaultdict(list)
    for event in task_end_events:
        row_counts_by_stage[event["Stage ID"]].append(
            event["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
        )
    return max(
        (
            max(counts) / sum(counts)
            for counts in row_counts_by_stage.values()
            if sum(counts) >= LARGE_STAGE_ROWS
        ),
        default=0.0,
    )


def measure_execution(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> ExecutionMetrics:
    log_dir.mkdir()
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        action()
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = [
        json.loads(line) for line in (log_dir / "events").read_bytes().splitlines()
    ]
    task_end_events = [event for event in events if "Task Metrics" in event]
    task_metrics = [event["Task Metrics"] for event in task_end_events]
    return ExecutionMetrics(
        sum(event["Event"] == "SparkListenerJobStart" for event in events),
        sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics),
        sum(
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            for metrics in task_metrics
        ),
        _largest_task_share(task_end_events),
        sum(
            metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for metrics in task_metrics
        ),
    )
