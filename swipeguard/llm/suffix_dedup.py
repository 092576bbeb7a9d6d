"""Substring deduplication using suffix arrays and longest previous factor (LPF) arrays.

A suffix array over the whole corpus would not fit in one task, but only suffixes that share their first
``min_length`` bytes need to be compared. Such suffixes have the same *anchor* (minimizer): the minimum
hash of the half-length n-grams in those bytes. This lets us partition the work without losing matches:

1. Group adjacent suffixes with the same anchor into a *segment*. Drop segments whose anchor occurs once.
2. Deduplicate identical segments, keeping the earliest, which shrinks heavily duplicated text.
3. Partition the segments by anchor. Each task builds suffix arrays over a few anchors at a time,
   and finds each suffix's longest earlier match from the previous and next smaller positions in
   suffix order (Crochemore and Ilie, "Computing longest previous factor in linear time", 2008).
4. If an anchor has too many distinct segments for one array, explode them into individual suffixes
   and deduplicate those as in step 2.

Hashes only determine which bytes are compared. Every match is verified against the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipeguard.llm.columns import (
    apply_bloom_filter,
    text_bytes,
    with_text_edits,
    with_derived_columns,
)
from swipeguard.llm.hashing import RollingHash, mix64
from swipeguard.llm.hot_keys import HotKeys
from swipeguard.llm.spans import (
    SPANS,
    Fingerprints,
    to_keyed_texts,
    merge_spans,
    find_repeated_spans,
)
from swipeguard.llm.tasks import chunks, map_rows, apply_row_udf
from swipeguard.sources.folders import ScratchSpace

MIN_LENGTH = 200
# Approximate size of the sort keys for one suffix array. The actual size is at most twice this.
SUFFIX_ARRAY_BYTES = 2**25

_POSITION_COLUMNS = ("id", "variant", "start")
_SEGMENT_SCHEMA = "anchor BIGINT, id BIGINT, variant INT, start INT, data BINARY"
_MATCH_SCHEMA = "id BIGINT, variant INT, start INT, stop INT, is_later BOOLEAN"
_COMPARISON_BATCH_SIZE = 2**13


def _split_by_anchor(
    texts: Sequence[bytes], min_length: int, rolling_hash: RollingHash
) -> Fingerprints:
    """Split the suffixes of at least ``min_length`` bytes into segments that share an anchor occurrence."""
    ngram_size = (min_length + 1) // 2
    text_offsets = np.cumsum([0, *map(len, texts)])
    hashes = rolling_hash(np.frombuffer(b"".join(texts), np.uint8), ngram_size)
    anchors = hashes
    covered = 1
    window_size = min_length - ngram_size + 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered = covered + step
    is_boundary = np.ones(len(anchors) + 1, bool)
    is_boundary[1:-1] = (anchors[1:] != anchors[:-1]) | (
        hashes[: len(anchors)] == anchors
    )[:-1]
    is_boundary[text_offsets[text_offsets < len(anchors)]] = True
    boundaries = np.flatnonzero(is_boundary)
    text_indices = np.searchsorted(text_offsets, boundaries[:-1], "right") - 1
    lengths = (
        np.minimum(boundaries[1:] + min_length - 1, text_offsets[text_indices + 1])
        - boundaries[:-1]
    )
    valid = np.flatnonzero(lengths >= min_length)
    anchor_hashes = mix64(anchors[boundaries[valid]])
    text_indices = text_indices[valid]
    return Fingerprints(
        anchor_hashes,
        anchor_hashes,
        text_indices,
        boundaries[valid] - text_offsets[text_indices],
        lengths[valid],
    )


def build_suffix_array(
    segments: list[bytes], min_length: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Build the suffix array and longest common prefix (LCP) array for suffixes of at least ``min_length`` bytes.

    Returns ``(positions, lcp, stride)``, with each position encoded as ``segment_index * stride + offset``.
    """
    lengths = np.array([len(segment) for segment in segments])
    width = int(lengths.max())
    stride = 2 * width - min_length
    text = np.frombuffer(
        b"".join(segment.ljust(stride, b"\0") for segment in segments), np.uint8
    )
    suffixes = sliding_window_view(text, width)
    suffix_lengths = (lengths[:, None] - np.arange(stride)).ravel()
    positions = np.flatnonzero(suffix_lengths >= min_length)
    positions = positions[
        np.argsort(suffixes[positions].view(f"S{width}").ravel(), kind="stable")
    ]
    lcp = np.zeros(len(positions), np.int64)
    for start in range(1, len(positions), _COMPARISON_BATCH_SIZE):
        batch = positions[start - 1 : start + _COMPARISON_BATCH_SIZE]
        keys = suffixes[batch]
        mismatches = keys[1:] != keys[:-1]
        batch_lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), width)
        lcp[start : start + len(batch_lcp)] = np.minimum(
            batch_lcp, np.minimum(suffix_lengths[batch[1:]], suffix_lengths[batch[:-1]])
        )
    return positions, lcp, stride


def _previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's previous smaller position in the suffix array, and the LCP of the two suffixes.

    The search stops once the LCP drops below ``min_length``.
    """
    nearest = np.arange(len(positions)) - 1
    lcp = lcp.copy()
    active = np.arange(len(positions))
    while len(active):
        starts_later = positions[nearest[active]] > positions[active]
        active = active[starts_later & (lcp[active] >= min_length)]
        skipped = nearest[active]
        lcp[active], nearest[active] = (
            np.minimum(lcp[active], lcp[skipped]),
            nearest[skipped],
        )
    return positions[nearest], lcp


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions with an LPF of at least ``min_length`` bytes, and the positions of their earlier matches."""
    left_positions, left_lcp = _previous_smaller(positions, lcp, min_length)
    right_positions, right_lcp = _previous_smaller(
        positions[::-1], np.roll(lcp, -1)[::-1], min_length
    )
    longest_previous_factor = np.maximum(left_lcp, right_lcp[::-1])
    sources = np.concatenate(
        (
            left_positions[left_lcp >= min_length],
            right_positions[right_lcp >= min_length],
        )
    )
    return positions[longest_previous_factor >= min_length], sources


def _candidate_segments(
    texts: DataFrame, min_length: int, scratch: ScratchSpace
) -> DataFrame:
    rolling_hash = RollingHash()

    def compute_anchors(text_batch: Sequence[bytes]) -> Fingerprints:
        return _split_by_anchor(text_batch, min_length, rolling_hash)

    def extract_segments(rows: Iterator[tuple]) -> Iterator[tuple]:
        for text_id, variant, data, spans in rows:
            fingerprints = compute_anchors(
                [data[span["start"] : span["stop"]] for span in spans]
            )
            starts = (
                fingerprints.starts
                + np.take([span["start"] for span in spans], fingerprints.owners)
            ).tolist()
            for anchor, start, length in zip(
                fingerprints.hashes.view(np.int64).tolist(),
                starts,
                fingerprints.lengths.tolist(),
            ):
                yield anchor, text_id, variant, start, data[start : start + length]

    repeated_spans = scratch.table(
        find_repeated_spans(texts, compute_anchors, max(min_length / 4, 1))
    )
    candidates = apply_bloom_filter(texts, repeated_spans).join(
        repeated_spans.hint("shuffle_hash"), ["id", "variant"]
    )
    return scratch.table(map_rows(candidates, extract_segments, _SEGMENT_SCHEMA))


def _deduplicate_segments(
    segments: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the earliest occurrence of each distinct segment, and the match spans of all duplicated segments."""
    first_position = F.min(F.struct(*_POSITION_COLUMNS)).alias("first")
    grouped = segments.groupBy("anchor", "data").agg(
        first_position, F.count("*").alias("copies")
    )
    earliest = scratch.table(grouped.select("anchor", "first.*", "data", "copies"))
    span_columns = *_POSITION_COLUMNS, (F.col("start") + F.octet_length("data")).alias(
        "stop"
    )
    duplicates = (
        segments.select(*span_columns)
        .join(earliest, list(_POSITION_COLUMNS), "left_anti")
        .withColumn("is_later", F.lit(True))
    )
    originals = earliest.filter("copies > 1").select(
        *span_columns, F.lit(False).alias("is_later")
    )
    return earliest.drop("copies"), duplicates.unionByName(originals)


def _find_factor_matches(
    segments: DataFrame, min_length: int, segments_per_batch: int
) -> DataFrame:
    def match_suffixes(rows: Iterator[tuple]) -> Iterator[tuple]:
        anchor_groups = (list(group) for _, group in groupby(rows, itemgetter(0)))
        for batch in chunks(
            (group for group in anchor_groups if len(group) > 1), segments_per_batch
        ):
            sorted_segments = sorted(row[1:] for row in chain.from_iterable(batch))
            positions, lcp, stride = build_suffix_array(
                [data for *_, data in sorted_segments], min_length
            )
            for is_later, match_positions in zip(
                (True, False), longest_previous_factors(positions, lcp, min_length)
            ):
                # Pad each segment by one position so that spans from adjacent segments are not merged.
                padded = match_positions + match_positions // stride
                for span_start, span_stop in zip(
                    *map(np.ndarray.tolist, merge_spans(padded, padded + min_length))
                ):
                    segment_index, offset = divmod(span_start, stride + 1)
                    text_id, variant, start, _ = sorted_segments[segment_index]
                    yield text_id, variant, start + offset, start + offset + span_stop - span_start, is_later

    return map_rows(
        segments.repartition("anchor").sortWithinPartitions("anchor"),
        match_suffixes,
        _MATCH_SCHEMA,
    )


def _find_matches(
    texts: DataFrame, min_length: int, array_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Find duplicate spans and their earlier matches, distinguished by ``is_later``."""
    segments_per_batch = max(
        array_bytes // ((min_length // 2 + 1) * (min_length + min_length // 2)), 1
    )
    segments, exact_matches = _deduplicate_segments(
        _candidate_segments(texts, min_length, scratch), scratch
    )
    repeated_anchors = scratch.table(
        segments.groupBy("anchor").count().filter("count > 1")
    )
    hot_anchors = scratch.table(
        repeated_anchors.filter(F.col("count") > segments_per_batch)
    )
    if not hot_anchors.isEmpty():
        hot_keys = HotKeys(hot_anchors, ["anchor"], "count")
        position = F.struct(*_POSITION_COLUMNS)
        suffixes = (
            hot_keys.join(segments, hot_anchors, position, "left_semi")
            .repartition(*_POSITION_COLUMNS)
            .selectExpr(
                "*",
                f"explode(sequence(0, octet_length(data) - {min_length})) AS skipped",
            )
            .selectExpr(
                "id",
                "variant",
                "start + skipped AS start",
                f"substr(data, skipped + 1, {min_length}) AS data",
            )
        )
        exact_matches = exact_matches.unionByName(
            _deduplicate_segments(
                suffixes.withColumn("anchor", F.xxhash64("data")), scratch
            )[1]
        )
        segments = hot_keys.join(segments, hot_anchors, position, "left_anti")
    return exact_matches.unionByName(
        _find_factor_matches(
            apply_bloom_filter(segments, repeated_anchors, "anchor"),
            min_length,
            segments_per_batch,
        )
    )


def _merge_match_spans(matches: DataFrame) -> DataFrame:
    """Merge matches into one ``(id, variant, spans)`` row per matched text. Text length bounds the match count."""

    def merge_matches(rows: Iterator[tuple]) -> Iterator[tuple]:
        for text_id, variant, packed_spans in rows:
            starts, stops = merge_spans(*np.divmod(np.array(packed_spans), 2**32))
            yield text_id, variant, list(zip(starts.tolist(), stops.tolist()))

    spans_by_text = matches.groupBy("id", "variant").agg(
        F.expr(f"collect_set(start * {2**32} + stop) AS edges")
    )
    return map_rows(
        spans_by_text, merge_matches, f"id BIGINT, variant INT, spans {SPANS}"
    )


def _cut_bytes(data: bytes, spans: list[dict]) -> tuple[bytes | None]:
    """Return a 1-tuple of ``data`` with the spans removed, or ``(None,)`` if there are no spans."""
    boundaries = [
        0,
        *(span[field] for span in spans for field in ("start", "stop")),
        len(data),
    ]
    return (
        (
            b"".join(
                data[start:stop]
                for start, stop in zip(boundaries[::2], boundaries[1::2])
            )
            if spans
            else None
        ),
    )


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    keep_first: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
    array_bytes: int = SUFFIX_ARRAY_BYTES,
) -> DataFrame:
    """Remove every substring of ``min_length`` UTF-8 bytes that has an earlier occurrence. No rows are dropped.

    Occurrences are ordered by document id, then by offset. Matches may overlap but never cross
    documents, and are computed on the original input. If ``keep_first`` is false, the earlier occurrences
    are removed too. Adds ``removed_spans`` (maximal half-open byte ranges), ``n_bytes`` (input size),
    ``n_removed`` and the exact ``kept_bytes``. In the text column, a partially removed character becomes U+FFFD.

    Short texts are unchanged, and null texts stay null with no bytes. Rows with a null or duplicate id
    are ordered deterministically based on their text. Duplicate rows tie in that order, so they match
    each other but neither counts as the later occurrence.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    with ScratchSpace(docs.sparkSession, "suffix-dedup") as scratch:
        matches = _find_matches(
            to_keyed_texts(docs, id_column, text_column),
            min_length,
            array_bytes,
            scratch,
        )
        merged_spans = scratch.result(
            _merge_match_spans(matches.filter("is_later") if keep_first else matches)
        )
    docs_with_spans = with_text_edits(
        docs,
        id_column,
        text_column,
        merged_spans,
        lambda edit: {"removed_spans": F.coalesce(edit["spans"], F.array())},
    )
    data = text_bytes(text_column)
    return with_derived_columns(
        docs_with_spans,
        apply_row_udf(_cut_bytes, "remaining BINARY", data, F.col("removed_spans")),
        lambda result: {
            text_column: F.coalesce(
                F.make_valid_utf8(result["remaining"].cast("string")), text_column
            ),
            "n_bytes": F.octet_length(data).cast("long"),
            "n_removed": F.coalesce(
                F.octet_length(data) - F.octet_length(result["remaining"]), F.lit(0)
            ).cast("long"),
            "kept_bytes": F.coalesce(result["remaining"], data),
        },
    )
