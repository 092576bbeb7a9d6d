"""Find text spans whose fingerprint occurs more than once in the corpus.

There is roughly one fingerprint per word, too many to store one per row. They are shuffled in blocks
instead, each packing a task's records for one bucket into a binary value. Spark first shuffles the
blocks by bucket to count fingerprints, then shuffles the duplicate spans by document. A task emits
each fingerprint only once per input chunk, so frequently duplicated passages do not cause bucket skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipeguard.llm.columns import alias_columns, text_bytes, text_key
from swipeguard.llm.hashing import HASH_BATCH_BYTES, run_starts, mix64
from swipeguard.llm.tasks import chunks, map_rows

SPANS = "ARRAY<STRUCT<start: INT, stop: INT>>"
RECORDS_AT_ONCE = 2**20
RECORDS_PER_BUCKET = 2**19
# Above this many buckets, blocks would be tiny, so shuffle in two stages: by lane (a bucket range), then by bucket.
MAX_FAN_OUT = 2**14

_PARCELS = "lane INT, payload BINARY"
_RECORD = np.dtype(
    [
        ("hash", "<u8"),
        ("id", "<i8"),
        ("variant", "<i4"),
        ("start", "<i4"),
        ("length", "<i4"),
        ("bucket", "<i4"),
    ]
)


class Fingerprints(NamedTuple):
    """Span fingerprints for a batch of texts; ``owners`` holds the index of each span's text.

    Two spans match if their hashes are equal and the high bits of their ``routes`` map to the same bucket.
    """

    hashes: np.ndarray
    routes: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray | int


def to_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Project each row to ``(id, variant, data)``."""
    return docs.select(
        *alias_columns(text_key(id_column, text_column)),
        text_bytes(text_column).alias("data"),
    )


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > stops[:-1]
    return starts[is_boundary[:-1]], stops[is_boundary[1:]]


def _merge_spans_by_text(records: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans within each text and return the records sorted by text key."""
    records = records.take(np.lexsort((records["variant"], records["id"])))
    group_starts = run_starts(records[["id", "variant"]])
    starts = (
        np.repeat(group_starts, np.diff(group_starts, append=len(records))) << 32
    ) + records["start"]
    starts, stops = merge_spans(starts, starts + records["length"])
    merged = records.take(starts >> 32)
    merged["start"], merged["length"] = starts & (2**32 - 1), stops - starts
    return merged


def _find_duplicate_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all duplicated hashes, and the index of one occurrence of each distinct hash."""
    order = np.argsort(hashes)
    starts = run_starts(hashes[order])
    counts = np.diff(starts, append=len(hashes))
    return np.sort(order[np.repeat(counts > 1, counts)]), np.sort(order[starts])


def _bucket_of(routing_hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return (
        (routing_hashes >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)
    ).astype(np.int32)


def _route_to_text_buckets(records: np.ndarray, num_buckets: int) -> np.ndarray:
    """Re-bucket known duplicates by text ID, in place. Text buckets use negative bucket numbers."""
    records["hash"] = 0
    records["bucket"] = -1 - _bucket_of(
        mix64(records["id"].astype(np.uint64)), num_buckets
    )
    return records


def _serialize_records(
    batches: Iterable[np.ndarray], buckets_per_lane: int
) -> Iterator[tuple[int, bytes]]:
    compressor = zstandard.ZstdCompressor(level=1)
    for records in map(np.concatenate, chunks(batches, RECORDS_AT_ONCE // 2)):
        lanes = records["bucket"] // buckets_per_lane
        # Sorting packed (lane, position) keys gives a stable order much faster than ``argsort``.
        order = np.sort(lanes.astype(np.int64) << 32 | np.arange(len(lanes))) & (
            2**32 - 1
        )
        for indices in np.split(order, run_starts(lanes[order]))[1:]:
            # Transpose the records into byte planes: most are nearly constant, so they compress well.
            byte_planes = (
                records.take(indices).view(np.uint8).reshape(len(indices), -1).T
            )
            yield int(lanes[indices[0]]), compressor.compress(byte_planes.tobytes())


def _deserialize_records(payload: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
        _RECORD.itemsize, -1
    )
    return byte_planes.T.copy().view(_RECORD).ravel()


def _iter_bucket_records(blocks: Iterator[tuple]) -> Iterator[tuple[int, np.ndarray]]:
    for bucket, rows in groupby(blocks, itemgetter(0)):
        yield bucket, np.concatenate(
            [_deserialize_records(payload) for _, payload in rows]
        )


def _shuffle_by_bucket(blocks: DataFrame, buckets_per_lane: int) -> DataFrame:
    """Shuffle blocks so that each holds a single bucket and blocks of the same bucket are adjacent."""

    def split_lanes(rows: Iterator[tuple]) -> Iterator[tuple]:
        return _serialize_records(
            (_deserialize_records(payload) for _, payload in rows), 1
        )

    if buckets_per_lane > 1:
        # Salt each lane by input partition ID, so a retried task sends the same records to the same partition.
        salt = F.pmod(F.spark_partition_id(), F.lit(buckets_per_lane))
        blocks = map_rows(
            blocks.repartition("lane", salt).sortWithinPartitions("lane"),
            split_lanes,
            _PARCELS,
        )
    return blocks.repartition("lane").sortWithinPartitions("lane")


def find_repeated_spans(
    texts: DataFrame,
    fingerprint_fn: Callable[[Sequence[bytes]], Fingerprints],
    bytes_per_span: float,
) -> DataFrame:
    """Return ``(id, variant, spans)`` with the merged duplicate spans of each text that has any.

    ``texts`` is the output of ``to_keyed_texts``. ``bytes_per_span`` is an estimate used to size the buckets.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    num_buckets = int(total_bytes / bytes_per_span) // RECORDS_PER_BUCKET + 1
    buckets_per_lane = -(-num_buckets // MAX_FAN_OUT)

    def build_records(rows: list[tuple]) -> np.ndarray:
        ids, variants, data = zip(*rows)
        fingerprints = fingerprint_fn(data)
        records = np.empty(len(fingerprints.hashes), _RECORD)
        records["hash"], records["bucket"] = fingerprints.hashes, _bucket_of(
            fingerprints.routes, num_buckets
        )
        records["id"], records["variant"] = np.take(ids, fingerprints.owners), np.take(
            variants, fingerprints.owners
        )
        records["start"], records["length"] = fingerprints.starts, fingerprints.lengths
        return records

    def find_local_duplicates(rows: Iterator[tuple]) -> Iterator[tuple]:
        for chunk in chunks(
            map(build_records, chunks(rows, HASH_BATCH_BYTES, lambda row: len(row[2]))),
            RECORDS_AT_ONCE,
        ):
            records = np.concatenate(chunk)
            chunk.clear()
            duplicate_indices, distinct_indices = _find_duplicate_hashes(
                records["hash"]
            )
            yield from _serialize_records(
                [
                    _route_to_text_buckets(
                        _merge_spans_by_text(records.take(duplicate_indices)),
                        num_buckets,
                    )
                ],
                buckets_per_lane,
            )
            records = records.take(distinct_indices)
            yield from _serialize_records([records], buckets_per_lane)

    def find_global_duplicates(blocks: Iterator[tuple]) -> Iterator[tuple]:
        duplicate_records = (
            (
                records
                if bucket < 0
                else _route_to_text_buckets(
                    records.take(_find_duplicate_hashes(records["hash"])[0]),
                    num_buckets,
                )
            )
            for bucket, records in _iter_bucket_records(blocks)
        )
        return _serialize_records(duplicate_records, buckets_per_lane)

    def merge_duplicate_spans(blocks: Iterator[tuple]) -> Iterator[tuple]:
        for _, records in _iter_bucket_records(blocks):
            merged_spans = _merge_spans_by_text(records)[
                ["id", "variant", "start", "length"]
            ].tolist()
            for key, text_spans in groupby(merged_spans, itemgetter(0, 1)):
                yield *key, [
                    (start, start + length) for _, _, start, length in text_spans
                ]

    duplicates = map_rows(
        _shuffle_by_bucket(
            map_rows(texts, find_local_duplicates, _PARCELS), buckets_per_lane
        ),
        find_global_duplicates,
        _PARCELS,
    )
    return map_rows(
        _shuffle_by_bucket(duplicates, buckets_per_lane),
        merge_duplicate_spans,
        f"id BIGINT, variant INT, spans {SPANS}",
    )
