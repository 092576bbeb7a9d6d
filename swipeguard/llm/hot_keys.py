"""Key salting for skewed joins between a DataFrame and its own per-key aggregates.

The aggregates already contain the row count for each key, so hot keys can be identified exactly
without another scan of the data.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipeguard.session import get_shuffle_partitions

SPLITS_PER_PARTITION = 2
MIN_ROWS_PER_SPLIT = 64


class HotKeys:
    """The values of ``key`` whose ``count`` in ``key_stats`` exceeds half the rows of an average shuffle partition.

    There are therefore at most two hot keys per partition. Each gets a number of salts proportional to its
    row count, rounded up to a power of two, for a total of fewer than eight salts per partition.
    """

    def __init__(self, key_stats: DataFrame, key: Iterable[str], count: str) -> None:
        self._key = list(key)
        self._by_salts = defaultdict(list)
        total, max_count = (
            value or 0 for value in key_stats.agg(F.sum(count), F.max(count)).first()
        )
        split_size = max(
            total
            / (SPLITS_PER_PARTITION * get_shuffle_partitions(key_stats.sparkSession)),
            MIN_ROWS_PER_SPLIT,
        )
        if max_count > split_size:
            for key_hash, num_rows in sorted(
                key_stats.filter(F.col(count) > split_size)
                .select(F.xxhash64(*self._key), count)
                .collect()
            ):
                self._by_salts[2 ** math.ceil(math.log2(num_rows / split_size))].append(
                    key_hash
                )

    def __bool__(self) -> bool:
        return bool(self._by_salts)

    def _salts(self, key: Sequence[Column | str]) -> Column:
        tiers = (
            F.when(F.xxhash64(*key).isin(hashes), num_salts)
            for num_salts, hashes in self._by_salts.items()
        )
        return F.coalesce(*tiers, F.lit(1)).cast("long")

    def one_salt(self, salt_by: Column | str, key: Iterable[Column] = ()) -> Column:
        """Return a row's salt. Pass ``key`` to use expressions in place of the named key columns."""
        return F.pmod(F.xxhash64(salt_by), self._salts(list(key) or self._key))

    def every_salt(self) -> Column:
        """Return an explode expression that replicates a row once for each salt of its key."""
        return F.explode(F.sequence(F.lit(0), self._salts(self._key) - 1))

    def join(
        self, df: DataFrame, other: DataFrame, salt_by: Column | str, how: str = "inner"
    ) -> DataFrame:
        """Join on the key, salting hot keys in ``df`` by ``salt_by``. Supports inner, left, semi and anti joins."""
        if not self:
            return df.join(other, self._key, how)
        df = df.withColumn("salt", self.one_salt(salt_by))
        other = other.withColumn("salt", self.every_salt())
        return df.join(other, [*self._key, "salt"], how).drop("salt")


def salt_hot_keys(
    key: Mapping[str, Column], key_stats: DataFrame, count: str, salt_by: Column | str
) -> tuple[Mapping[str, Column], DataFrame]:
    """Add ``salt`` to the join key expressions and the materialized ``key_stats`` if there are any hot keys."""
    hot_keys = HotKeys(key_stats, key, count)
    if not hot_keys:
        return key, key_stats
    return {
        **key,
        "salt": hot_keys.one_salt(salt_by, key.values()),
    }, key_stats.withColumn("salt", hot_keys.every_salt())


def skew_join(
    df: DataFrame,
    key_stats: DataFrame,
    on: Sequence[str],
    count: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``key_stats`` with ``HotKeys.join``, detecting hot keys from the counts in ``key_stats``."""
    return HotKeys(key_stats, on, count).join(df, key_stats, salt_by, how)
