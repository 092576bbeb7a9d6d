"""Partition an ordered corpus into contiguous shards, minimizing the size of the largest shard.

Groups of rows are never split. A capacity is feasible if greedily filling the shards fits all groups,
and a binary search finds the smallest feasible capacity. The greedy check only needs the last group
boundary before a given offset. Spark computes all boundaries with a distributed prefix sum, and the
search fetches only the pages of boundaries around its split points.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipeguard.llm.columns import text_bytes, with_lookup_columns
from swipeguard.llm.hot_keys import salt_hot_keys
from swipeguard.operators.sequences import Sequences, count, count_at_most, sum_scan
from swipeguard.sources.folders import ScratchSpace

PAGE_SIZE = 512


class _Boundary(NamedTuple):
    """Cumulative size, group count and row count at the start of a group or the end of the corpus."""

    offset: int
    rank: int
    rows_before: int


class _BoundaryIndex:
    """A multi-level index of group boundaries whose pages are fetched on demand.

    Within a range that has not been fetched yet, every offset is treated as a boundary. This can only
    overestimate feasibility, so a search that ends on actual boundaries is exact.
    """

    def __init__(self, groups: DataFrame, page_size: int) -> None:
        self._groups, self._page_size = groups, page_size
        self.end = _Boundary(
            *(
                value or 0
                for value in groups.agg(
                    F.sum("size"), F.count("*"), F.sum("rows")
                ).first()
            )
        )
        self._known = {0: _Boundary(0, 0, 0), self.end.offset: self.end}
        self._offsets = sorted(self._known)

    def __getitem__(self, offset: int) -> _Boundary:
        return self._known[offset]

    def _known_around(self, offset: int) -> tuple[_Boundary, _Boundary]:
        lower_index = bisect_right(self._offsets, offset) - 1
        upper_index = bisect_left(self._offsets, offset)
        return self[self._offsets[lower_index]], self[self._offsets[upper_index]]

    def around(self, offset: int) -> tuple[int, int]:
        """Return the nearest boundary offsets at or before ``offset`` and at or after it."""
        offset = min(max(offset, 0), self.end.offset)
        lower, upper = self._known_around(offset)
        return (
            (lower.offset, upper.offset)
            if upper.rank - lower.rank <= 1
            else (offset, offset)
        )

    def fetch_around(self, offsets: list[int]) -> bool:
        """Fetch the next-level page for each offset that is not a known boundary; return False if all are known."""
        pages_by_step: dict[int, set[int]] = {}
        for lower, upper in map(self._known_around, set(offsets) - self._known.keys()):
            step = 1
            while step * self._page_size < upper.rank - lower.rank:
                step *= self._page_size
            pages_by_step.setdefault(step, set()).add(
                lower.rank // (step * self._page_size)
            )
        if not pages_by_step:
            return False
        predicates = (
            (F.col("rank") % step == 0)
            & F.expr(f"rank DIV {step * self._page_size}").isin(sorted(page_numbers))
            for step, page_numbers in pages_by_step.items()
        )
        self._fetch(reduce(or_, predicates))
        return True

    def fetch_last(self, groups: int) -> list[int]:
        """Fetch the last ``groups`` group offsets, padding with the end offset if there are too few."""
        return (
            self._fetch(F.col("rank") >= self.end.rank - groups)
            + [self.end.offset] * groups
        )[:groups]

    def _fetch(self, predicate: Column) -> list[int]:
        boundary_rows = (
            self._groups.filter(predicate).select(*_Boundary._fields).collect()
        )
        self._known.update((row.offset, _Boundary(*row)) for row in boundary_rows)
        self._offsets = sorted(self._known)
        return sorted(row.offset for row in boundary_rows)


def _min_shard_capacity(boundaries: _BoundaryIndex, num_shards: int) -> int:
    def is_feasible(capacity: int) -> bool:
        offset = 0
        for _ in range(num_shards):
            offset = boundaries.around(offset + capacity)[0]
        return offset == boundaries.end.offset

    return bisect_left(range(boundaries.end.offset + 1), True, key=is_feasible)


def _shard_starts(boundaries: _BoundaryIndex, num_shards: int) -> list[_Boundary]:
    """Choose shard starts within the minimum capacity, using any slack to balance the remaining shards."""
    end = boundaries.end.offset
    latest_starts = boundaries.fetch_last(num_shards)
    while True:
        capacity = _min_shard_capacity(boundaries, num_shards)
        earliest_starts = [end]
        for _ in range(num_shards - 1):
            earliest_starts.append(boundaries.around(earliest_starts[-1] - capacity)[1])
        starts = [0]
        for remaining_shards in range(num_shards, 1, -1):
            start = starts[-1]
            even_split = start - (start - end) // remaining_shards
            nearest = min(
                boundaries.around(even_split),
                key=lambda split: (split == start, abs(split - even_split)),
            )
            furthest = min(
                boundaries.around(start + capacity)[0], latest_starts[len(starts)]
            )
            starts.append(
                min(max(nearest, earliest_starts[remaining_shards - 1]), furthest)
            )
        if not boundaries.fetch_around([*earliest_starts, *starts]):
            return [boundaries[start] for start in starts]


def assign_shards(
    rows: DataFrame,
    shards: int,
    size: Column,
    group: Column,
    order: Column,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive, zero-based ``slot`` within that shard.

    Rows with the same ``group``, including null, are co-located. Groups are sorted by their minimum
    ``order``, and rows within a group by their own ``order``, nulls first. Ties between groups are
    broken by ``group``; tied rows, such as duplicates, get consecutive slots. A ``size`` that is null
    or below 1 counts as 1. Trailing shards are empty if there are too few groups. The input is
    materialized once, so pass only the required columns.
    """
    if shards < 1 or page_size < 2:
        raise ValueError("shards must be positive, and page_size at least 2")
    with ScratchSpace(rows.sparkSession, "sharding") as scratch:
        keyed_rows = scratch.result(
            rows.select(
                F.struct("*").alias("row"),
                F.greatest(size.cast("long"), F.lit(1)).alias("size"),
                group.alias("key"),
                order.alias("place"),
                F.monotonically_increasing_id().alias("number"),
            )
        )
        aggregates = (
            F.min("place").alias("first"),
            F.sum("size").alias("size"),
            F.count("*").alias("rows"),
        )
        ordered = Sequences.of(
            scratch.table(keyed_rows.groupBy("key").agg(*aggregates)),
            [],
            ["first", "key"],
        )
        groups = scratch.result(
            ordered.before(
                offset=sum_scan("size"), rank=count(), rows_before=sum_scan("rows")
            ).rows
        )
    start_rows = F.lit(
        [
            start.rows_before
            for start in _shard_starts(_BoundaryIndex(groups, page_size), shards)
        ]
    )

    def add_shard_and_slot(lookup: Column) -> dict[str, Column]:
        shard = count_at_most(lookup["rows_before"], start_rows, shards) - 1
        slot = lookup["rows_before"] + F.col("in_group") - F.get(start_rows, shard)
        return {"row": F.col("row").withField("shard", shard).withField("slot", slot)}

    numbered_rows = (
        Sequences.of(keyed_rows, ["key"], ["place", "number"])
        .before(in_group=count())
        .rows
    )
    salted_lookup = salt_hot_keys(
        {"key": F.col("key")},
        groups.select("key", "rows", "rows_before"),
        "rows",
        "number",
    )
    return with_lookup_columns(
        numbered_rows, *salted_lookup, add_shard_and_slot
    ).select("row.*")


def stored_size(text: Column | str) -> Column:
    """Return the size of a text in a shard: its UTF-8 byte length plus one separator byte."""
    return F.octet_length(text_bytes(text)).cast("long") + 1


def text_group(text: Column | str) -> Column:
    """Return a SHA-256 key for grouping identical texts, treating null as empty."""
    return F.unhex(F.sha2(text_bytes(text), 256))


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write documents to balanced ``shard=N`` Parquet partitions, sorted by slot with duplicates co-located."""
    sharded = assign_shards(
        docs,
        shards,
        stored_size(text_column),
        text_group(text_column),
        F.col(id_column),
    )
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
