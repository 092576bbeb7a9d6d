"""Replay recorded data through a service, in arrival order and in batches of bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swipeguard.operators.sequences import count_at_most
from swipeguard.operators.skew import deduplicate
from swipeguard.schemas import MESSAGE_POSITION
from swipeguard.session import run_in_parallel
from swipeguard.sources import folders
from swipeguard.sources.tables import Table
from swipeguard.sources.topics import FileTopics
from swipeguard.streaming.runtime import Progress

MIN_BATCHES = 3
ROWS_PER_CORE_AND_BATCH = 2_000_000


@dataclass(frozen=True)
class Feed:
    """Recorded rows and the input table a service will stream them from.

    ``arrival`` is a numeric expression that increases in arrival order. Rows are deduplicated
    on the ``copies_by`` columns within each batch.
    """

    rows: DataFrame
    inbox: Table
    arrival: Column
    copies_by: tuple[str, ...] = ()

    @classmethod
    def of_archive(cls, archive_df: DataFrame, topics: FileTopics) -> Feed:
        """Build a feed of archived messages in log order, deduplicated by log position."""
        return cls(
            archive_df, topics.table, F.unix_micros("appended_at"), MESSAGE_POSITION
        )

    def since(self, start_time: datetime) -> Feed:
        """Filter an archive feed to the messages that a service starting at ``start_time`` would read."""
        return replace(self, rows=self.rows.filter(F.col("appended_at") >= start_time))


def replay(
    feeds: Sequence[Feed],
    location: str,
    start_service: Callable[[Progress], StreamingQuery],
) -> Progress:
    """Publish the feeds one slice at a time, running the service on each slice.

    The service stops after each slice and resumes from its checkpoint for the next. An interrupted
    replay resumes where it left off when rerun with the same ``location``.
    """
    spark = feeds[0].rows.sparkSession
    staging_paths = [f"{location}/slices/{i}" for i in range(len(feeds))]
    run_in_parallel(
        spark,
        *(
            partial(_write_slices, feed, path)
            for feed, path in zip(feeds, staging_paths)
        ),
    )
    checkpoint = Progress(f"{location}/progress")

    slices_by_feed = [
        [name for name in folders.list_names(spark, path) if name.startswith("load=")]
        for path in staging_paths
    ]
    for slice_names in list(zip_longest(*slices_by_feed)) or [()]:
        for feed, path, name in zip(feeds, staging_paths, slice_names):
            if name:
                feed.inbox.create()
                folders.commit_folder(
                    spark, f"{path}/{name}", f"{feed.inbox.path}/{name}"
                )
        start_service(checkpoint).awaitTermination()
    return checkpoint


def _write_slices(feed: Feed, path: str) -> None:
    """Split a feed into slices at arrival quantiles, in a single partitioned write."""
    spark = feed.rows.sparkSession
    if folders.exists(spark, path):
        return
    df = feed.rows.withColumn("_arrival", feed.arrival)
    required_batches = math.ceil(
        df.count() / (ROWS_PER_CORE_AND_BATCH * spark.sparkContext.defaultParallelism)
    )
    num_batches = max(required_batches, MIN_BATCHES)
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = df.agg(
        F.percentile_approx("_arrival", quantiles, 100 * num_batches)
    ).first()[0] or [0]

    slice_index = count_at_most(
        F.col("_arrival") - 1, F.lit(boundaries), len(boundaries)
    )
    sliced_df = df.withColumn("load", F.format_string("slice-%09d", slice_index)).drop(
        "_arrival"
    )
    if feed.copies_by:
        sliced_df = deduplicate(sliced_df, [*feed.copies_by, "load"])
    folders.write_once(spark, sliced_df.write.partitionBy("load").parquet, path)
