"""Joins and deduplication that stay balanced under key skew.

Hot keys are detected from a bounded sample. The sample only affects how rows are distributed
across tasks, never the results.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipeguard.session import get_shuffle_partitions

SAMPLES_PER_PARTITION = 32
MAX_SAMPLES = 2**18
MAX_SAMPLED_SHARE = 1 / 16
# Minimum number of sampled rows for a key to be hot, equivalent to a quarter of a shuffle partition.
HOT_KEY_SAMPLE_THRESHOLD = 8


def sorted_sample(df: DataFrame, row_count: int | None = None) -> DataFrame | None:
    """Return a sorted uniform sample of at most ``MAX_SAMPLES`` rows, or None if ``df`` is too small for hot keys.

    Triggers a count unless an approximate ``row_count`` is provided.
    """
    spark = df.sparkSession
    row_count = df.count() if row_count is None else row_count
    if row_count * MAX_SAMPLED_SHARE < HOT_KEY_SAMPLE_THRESHOLD:
        return None
    num_partitions = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    target_size = min(SAMPLES_PER_PARTITION * num_partitions, 0.9 * MAX_SAMPLES)
    return (
        df.sample(min(target_size / row_count, MAX_SAMPLED_SHARE), seed=0)
        .orderBy(*df.columns)
        .limit(MAX_SAMPLES)
    )


def hot_values(sampled: Iterable[int]) -> dict[int, int]:
    """Return the sampled values that meet the hot key threshold, with their counts."""
    return {
        value: count
        for value, count in sorted(Counter(sampled).items())
        if count >= HOT_KEY_SAMPLE_THRESHOLD
    }


def _hash_sql(key: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{name}`' for name in key) or 0})"


def key_hash(key: Sequence[str]) -> Column:
    return F.expr(_hash_sql(key))


def key_hash_in(key: Sequence[str], hashes: Iterable[int]) -> Column:
    return F.expr(f"{_hash_sql(key)} IN ({', '.join(f'{value}L' for value in hashes)})")


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key according to ``order``.

    Spark also applies the rank limit before the shuffle, so each task emits one row per key
    regardless of how many it reads.
    """
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def deduplicate(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame on ``id_cols``."""
    if not df.isStreaming:
        return first_per_key(df, id_cols, id_cols)

    @F.arrow_udf("BOOLEAN")
    def is_first_in_batch(*columns: pa.Array) -> pa.Array:
        is_first = np.zeros(len(columns[0]), bool)
        indexed = pa.table(
            [*columns, np.arange(len(is_first))], names=[*id_cols, "_row"]
        )
        is_first[
            indexed.group_by(list(id_cols), use_threads=False).aggregate(
                [("_row", "min")]
            )["_row_min"]
        ] = True
        return pa.array(is_first)

    # Streaming ``dropDuplicates`` has no map-side combine, so deduplicate each Arrow batch before the shuffle.
    return df.filter(is_first_in_batch.asNondeterministic()(*id_cols)).dropDuplicates(
        list(id_cols)
    )


def map_side_combine(
    df: DataFrame,
    key: Sequence[str],
    aggregations: Mapping[str, str],
    order: Sequence[str] = (),
) -> DataFrame:
    """Partially aggregate without a shuffle, which a stream cannot otherwise do before a stateful function.

    ``aggregations`` maps each non-key column to the name of a type-preserving Arrow aggregate.
    """

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.table(
                batch.sort_by([(name, "ascending") for name in order])
                if order
                else batch
            )
            aggregated = table.group_by(list(key), use_threads=False).aggregate(
                list(aggregations.items())
            )
            aggregated = aggregated.select(
                [*key, *(f"{name}_{func}" for name, func in aggregations.items())]
            )
            yield from aggregated.rename_columns([*key, *aggregations]).to_batches()

    df = df.select(*key, *aggregations)
    return df.mapInArrow(combine, df.schema.toNullable())


def deduplicate_hot_keys(
    df: DataFrame, id_cols: Sequence[str], hot_hashes: Sequence[int]
) -> DataFrame:
    """Deduplicate only the hot IDs, so the rest can be deduplicated after a shuffle on another key."""
    if not hot_hashes:
        return df
    is_hot = key_hash_in(id_cols, hot_hashes)
    return df.filter(~is_hot).unionByName(deduplicate(df.filter(is_hot), id_cols))


@dataclass(frozen=True)
class Salt:
    """An extra join column that salts only the hot keys of a skewed table.

    ``spread`` assigns that table's rows to salt buckets by hashing ``identity``, and ``repeat``
    replicates the other side of the join across the buckets. Duplicate rows share a bucket, so
    the hashes of heavily duplicated IDs are recorded in ``much_copied``.
    """

    key: tuple[str, ...]
    identity: tuple[str, ...]
    hot: tuple[int, ...] = ()
    ways: int = 1
    much_copied: tuple[int, ...] = ()

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        key: Sequence[str],
        id_cols: Sequence[str],
        row_count: int | None = None,
    ) -> Salt:
        """Detect the hot keys in ``df``, keeping at most ``MAX_SAMPLES / HOT_KEY_SAMPLE_THRESHOLD`` hashes."""
        return cls.measure_all(df, [(key, id_cols)], row_count)[0]

    @classmethod
    def measure_all(
        cls,
        df: DataFrame,
        key_specs: Sequence[tuple[Sequence[str], Sequence[str]]],
        row_count: int | None = None,
    ) -> list[Salt]:
        """Build a salt for each ``(key, id_cols)`` pair from a single sample."""
        hashes = [
            F.array(*map(key_hash, spec)).alias(f"pair_{i}")
            for i, spec in enumerate(key_specs)
        ]
        sample = sorted_sample(df.select(*hashes), row_count) if key_specs else None
        sampled = [] if sample is None else sample.collect()
        salts = []
        for i, (key, id_cols) in enumerate(key_specs):
            pairs = [tuple(row[i]) for row in sampled]
            hot_keys = hot_values(value for value, _ in set(pairs))
            num_buckets = (
                4 * max(hot_keys.values(), default=0) // HOT_KEY_SAMPLE_THRESHOLD + 1
            )
            salts.append(
                cls(
                    tuple(key),
                    tuple(id_cols),
                    tuple(hot_keys),
                    num_buckets,
                    tuple(hot_values(id_hash for _, id_hash in pairs)),
                )
            )
        return salts

    @property
    def columns(self) -> list[str]:
        """A list containing the salt column name, or an empty list if there are no hot keys."""
        return [f"_salt_{'_'.join(self.identity)}"] if self.hot else []

    @property
    def is_hot(self) -> Column:
        return key_hash_in(self.key, self.hot)

    def spread(self, df: DataFrame) -> DataFrame:
        if not self.hot:
            return df
        return df.withColumn(
            self.columns[0], F.pmod(key_hash(self.identity), self._ways())
        )

    def repeat(self, df: DataFrame) -> DataFrame:
        if not self.hot:
            return df
        return df.withColumn(
            self.columns[0], F.explode(F.sequence(F.lit(0), self._ways() - 1))
        )

    def join(self, left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        """Join the skewed table ``left`` to ``right`` on the salted key. Supports inner, left, semi and anti joins."""
        return (
            self.spread(left)
            .join(self.repeat(right), [*self.key, *self.columns], how)
            .drop(*self.columns)
        )

    def _ways(self) -> Column:
        return F.when(self.is_hot, self.ways).otherwise(1).cast("long")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    id_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join on ``key``, salting the hot keys of ``left``. ``left`` is sampled first, so it should be cheap to read."""
    return Salt.measure(left, key, id_cols).join(left, right, how)
