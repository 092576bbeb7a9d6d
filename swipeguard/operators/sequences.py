"""Skew-resistant running totals, ranks and lag/lead values over ordered rows.

A window partitioned by card sends all rows of the busiest card to one task. This module instead
range-partitions each hot key into blocks of similar size. The window runs within each block, and
a small table of per-block aggregates supplies the contribution of the other blocks. All other
keys use a single block.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from swipeguard.functions.times import micros_between
from swipeguard.operators.skew import (
    HOT_KEY_SAMPLE_THRESHOLD,
    deduplicate_hot_keys,
    hot_values,
    key_hash,
    key_hash_in,
    sorted_sample,
)

_BLOCK_COLUMN = "_block"
# Hash of the key and block. Sorting by it first resolves most comparisons without reading the key.
_LANE_COLUMN = "_lane"
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class Scan:
    """A running aggregate that can be computed per block (``fold``) and combined across blocks (``merge``)."""

    value: Column | str
    fold: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    by_position: bool = False


def sum_scan(value: Column | str) -> Scan:
    """Return a running sum that defaults to 0 when there are no values."""
    return Scan(
        value,
        F.sum,
        lambda local, carry: F.coalesce(local + carry, local, carry, F.lit(0)),
    )


def count() -> Scan:
    return sum_scan(F.lit(1))


def max_scan(value: Column | str) -> Scan:
    return Scan(value, F.max, F.greatest)


def least(value: Column | str) -> Scan:
    return Scan(value, F.min, F.least)


def nearest(value: Column | str) -> Scan:
    """Return a scan that finds the nearest non-null value in sort order."""
    return Scan(
        value,
        lambda column: F.last(column, ignorenulls=True),
        F.coalesce,
        by_position=True,
    )


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by ``key`` and sorted by ``order``: ascending, nulls first, without ties."""

    _rows: DataFrame
    key: tuple[str, ...]
    order: tuple[str, ...]
    _hot: tuple[int, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        like: DataFrame | None = None,
        repeats: bool = False,
    ) -> Sequences:
        """Build sequences with hot keys split into blocks. An empty ``key`` treats all rows as one sequence.

        Block boundaries come from a bounded sample of ``df``, or of ``like``, a DataFrame with a
        similar distribution that is cheaper to read. With ``repeats``, rows are deduplicated on
        ``key`` and ``order`` in the same shuffle and sort that the scans use.
        """
        sort_key = F.struct(key_hash(key).alias("_key"), *order)
        id_cols = [*key, *order]
        keys_df = (df if like is None else like).select(
            sort_key.alias("place"), key_hash(id_cols).alias("identity")
        )
        sample = sorted_sample(keys_df)
        as_json = F.to_json("place", _TIMESTAMP_OPTIONS).alias("text")
        sampled = (
            []
            if sample is None
            else sample.select(
                F.expr("place._key AS key"), "identity", as_json
            ).collect()
        )
        key_groups = (
            list(group)
            for _, group in groupby(dict.fromkeys(sampled), key=lambda row: row.key)
        )
        splits = [
            row
            for group in key_groups
            for row in group[HOT_KEY_SAMPLE_THRESHOLD - 1 :: HOT_KEY_SAMPLE_THRESHOLD]
        ]
        hot_hashes = tuple(sorted({row.key for row in splits}))

        block_id = F.lit(0)
        if splits:
            schema = ArrayType(keys_df.schema["place"].dataType)
            bounds = F.from_json(
                F.lit(f"[{','.join(row.text for row in splits)}]"),
                schema,
                _TIMESTAMP_OPTIONS,
            )
            block_id = F.when(
                key_hash_in(key, hot_hashes),
                count_at_most(sort_key, bounds, len(splits)),
            ).otherwise(0)
        if repeats:
            df = deduplicate_hot_keys(
                df, id_cols, list(hot_values(row.identity for row in sampled))
            )
        df = df.withColumn(_BLOCK_COLUMN, block_id).withColumn(
            _LANE_COLUMN, key_hash([*key, _BLOCK_COLUMN])
        )
        if repeats:
            local_window = Window.partitionBy(
                _LANE_COLUMN, *key, _BLOCK_COLUMN
            ).orderBy(*order)
            is_first = F.rank().over(local_window) == F.row_number().over(local_window)
            df = (
                df.withColumn("_is_first", is_first)
                .filter("_is_first")
                .drop("_is_first")
            )
        return cls(df, tuple(key), tuple(order), hot_hashes)

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_BLOCK_COLUMN, _LANE_COLUMN)

    def with_columns(self, **columns: Column) -> Sequences:
        return replace(self, _rows=self._rows.withColumns(columns))

    def before(self, **scans: Scan) -> Sequences:
        """Add per-key running aggregates over all preceding rows."""
        return self.scan(before=scans)

    def through(self, **scans: Scan) -> Sequences:
        """Add per-key running aggregates over all preceding rows and the current row."""
        return self.scan(through=scans)

    def scan(
        self,
        before: Mapping[str, Scan] | None = None,
        through: Mapping[str, Scan] | None = None,
        after: Mapping[str, Scan] | None = None,
    ) -> Sequences:
        """Add aggregates over preceding (``before``), preceding and current (``through``) or following rows (``after``)."""
        scans = {}
        local_exprs = {}
        block_aggs = []
        carry_exprs = []
        for frame_scans, direction, nearest_by, frame_end in (
            (before, F.asc, F.max_by, -1),
            (through, F.asc, F.max_by, 0),
            (after, F.desc, F.min_by, -1),
        ):
            if not frame_scans:
                continue
            local_window = Window.partitionBy(
                _LANE_COLUMN, *self.key, _BLOCK_COLUMN
            ).orderBy(*map(direction, self.order))
            local_window = local_window.rowsBetween(
                Window.unboundedPreceding, frame_end
            )
            carry_window = Window.partitionBy(*self.key).orderBy(
                direction(_BLOCK_COLUMN)
            )
            carry_window = carry_window.rowsBetween(Window.unboundedPreceding, -1)
            for name, scan in frame_scans.items():
                scans[name] = scan
                agg_expr = scan.fold(scan.value)
                local_exprs[name] = agg_expr.over(local_window)
                if scan.by_position:
                    agg_expr = nearest_by(
                        scan.value,
                        F.when(F.isnotnull(scan.value), F.struct(*self.order)),
                    )
                block_aggs.append(agg_expr.alias(name))
                carry_exprs.append(scan.fold(name).over(carry_window).alias(name))

        scanned = self._rows.withColumns(local_exprs)
        if self._hot:
            # At most two summaries per block boundary, so the broadcast is bounded by the sample size.
            block_key = F.struct(*self.key, _BLOCK_COLUMN)
            summaries = (
                self._rows.filter(key_hash_in(self.key, self._hot))
                .groupBy(*self.key, _BLOCK_COLUMN)
                .agg(*block_aggs)
            )
            carry_df = summaries.select(
                block_key.alias("_at"), F.struct(*carry_exprs).alias("_carried")
            )
            scanned = scanned.join(
                F.broadcast(carry_df), block_key == F.col("_at"), "left"
            )
        merged_exprs = {
            name: scan.merge(
                F.col(name), F.col(f"_carried.{name}") if self._hot else F.lit(None)
            )
            for name, scan in scans.items()
        }
        return replace(
            self, _rows=scanned.withColumns(merged_exprs).drop("_at", "_carried")
        )


def count_at_most(value: Column, sorted_values: Column, size: int) -> Column:
    """Count the elements of a sorted array that are at most ``value``, using binary search."""
    steps = F.lit([2**power for power in reversed(range(size.bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        next_index = index + step
        return F.when(
            F.try_element_at(sorted_values, next_index) <= value, next_index
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def with_session_start(
    intervals: Sequences, start: str, end: str, gap_micros: int
) -> DataFrame:
    """Sessionize time intervals ordered by ``start``, adding a ``session_start`` column.

    An interval begins a new session unless it starts at most ``gap_micros`` after an earlier one ends.
    """
    is_new_session = F.col("_reach").isNull() | (
        micros_between("_reach", start) > gap_micros
    )
    intervals = intervals.before(_reach=max_scan(end)).through(
        session_start=max_scan(F.when(is_new_session, F.col(start)))
    )
    return intervals.rows.drop("_reach")
