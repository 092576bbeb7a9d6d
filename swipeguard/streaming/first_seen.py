"""Track the first message per key, such as a card's home device or the first occurrence of an ID.

Passing every message through a stateful function would send all of a hot card's messages to one
task. Instead, a streaming aggregation, which partially aggregates before the shuffle, keeps each
key's first message in the state store. In update mode it emits that entry for every key in the
micro-batch. The entries are unioned with the messages, and the batch handler matches the two.
Work per batch scales with the batch size, not with the number of keys in state.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swipeguard.operators.events import union_all
from swipeguard.schemas import LOG_ORDER

# Order by batch ID first, so a later batch never replaces an entry, regardless of timestamps.
# Entries from ``seed_df`` have a null batch ID and sort before all others.
_ARRIVAL_ORDER = ("batch", *LOG_ORDER)


def _batch_number(spark: SparkSession) -> Column:
    """Return the current micro-batch ID. Spark exposes it only to tasks, so one task per batch reads it."""

    # A decimal is not inlined into the generated code, so batches can reuse the compiled code.
    @F.udf("DECIMAL(18, 0)", useArrow=False)
    def get_batch_id() -> Decimal:
        return Decimal(TaskContext.get().getLocalProperty("streaming.sql.batchId"))

    return spark.range(1, numPartitions=1).select(get_batch_id()).scalar()


def union_first_seen_entries(
    validated_df: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str] = (),
    seed_df: DataFrame | None = None,
    derive_keys: Callable[[DataFrame], DataFrame] | None = None,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Union the validated messages with the first-seen entries for their keys. Requires update mode.

    Messages with ``problems`` create no entry. Nor do messages with a null key, unless keys come
    from ``derive_keys``. ``seed_df`` is a stream of keys and their ``value_cols``, treated as seen
    before any message. ``extra_aggs`` are additional aggregates to maintain per key.

    Without ``value_cols`` or ``extra_aggs``, an entry only identifies the message that created it.
    It is emitted once, in that message's batch and partition, for use by ``with_is_first``.
    """
    # Both branches reuse one exchange, so payloads are parsed once. The generator stops a branch's
    # filters and column pruning from being pushed below the exchange, which would prevent reuse.
    # The position columns are only aliased, so Spark preserves the output partitioning. Without the
    # alias, the union would push its own below the exchange in one branch, also preventing reuse.
    position_cols = (F.col(name).alias(name) for name in LOG_ORDER)
    payload_cols = validated_df.drop(*LOG_ORDER).columns
    shuffled_df = validated_df.repartition(*LOG_ORDER).select(
        *position_cols, F.inline(F.array(F.struct(*payload_cols)))
    )
    messages_df = shuffled_df.withColumn(
        "batch", _batch_number(validated_df.sparkSession)
    )
    keyed_df = messages_df.filter("problems IS NULL")
    keyed_df = (
        derive_keys(keyed_df) if derive_keys else keyed_df.dropna(subset=list(key_cols))
    )
    if seed_df is not None:
        keyed_df = union_all([keyed_df, seed_df])
    first_seen = F.min(F.struct(*_ARRIVAL_ORDER, *value_cols)).alias("first")
    latest_batch = F.max("batch").alias("batch")
    entries_df = (
        keyed_df.groupBy(*key_cols)
        .agg(first_seen, latest_batch, *extra_aggs)
        .filter("batch IS NOT NULL")
    )
    if not value_cols and not extra_aggs:
        new_df = entries_df.filter("first.batch = batch").withColumns(
            {name: F.col(f"first.{name}") for name in LOG_ORDER}
        )
        entries_df = new_df.dropna(subset=list(LOG_ORDER)).repartition(*LOG_ORDER)
    return union_all([messages_df, entries_df])


def select_messages(batch_df: DataFrame) -> DataFrame:
    return batch_df.filter("first IS NULL").drop("first")


def select_first_seen_entries(batch_df: DataFrame) -> DataFrame:
    return batch_df.filter("first IS NOT NULL")


def with_is_first(batch_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the batch's messages, with ``is_first`` flagging the first occurrence of each key.

    Messages and entries are already partitioned by log position, so this needs no shuffle, and a
    heavily duplicated key does not cause skew.
    """
    has_entry = F.bool_or(F.isnotnull("first")).over(
        Window.partitionBy(*LOG_ORDER, *key_cols)
    )
    return select_messages(batch_df.withColumn("is_first", has_entry))
