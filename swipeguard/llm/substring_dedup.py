"""Remove verbatim duplicate passages using Rabin-Karp hashes over sliding windows of words.

Each window has two independent hashes: one selects its bucket, and a second, 64-bit hash is counted
within that bucket. Bucket size stays constant as the corpus grows, so the collision probability per
window stays near 2**-44 at any scale.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipeguard.llm.columns import (
    WHITE_SPACE,
    text_bytes,
    with_text_edits,
    with_derived_columns,
)
from swipeguard.llm.hashing import MULTIPLIERS, RollingHash, hash_words
from swipeguard.llm.spans import Fingerprints, to_keyed_texts, find_repeated_spans
from swipeguard.llm.tasks import apply_row_udf
from swipeguard.sources.folders import ScratchSpace

WINDOW_WORDS = 35
TYPICAL_WORD_BYTES = 6

_IS_SPACE = bytes(chr(byte) in WHITE_SPACE for byte in range(256))


def _cut_words(data: bytes, spans: list[dict]) -> tuple[int, int, bytes | None]:
    """Return the total word count, the removed word count and the remaining text (None if unchanged)."""
    is_space = np.frombuffer((b" " + data).translate(_IS_SPACE), bool)
    word_offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(data))
    bounds = [
        0,
        *(word_offsets[span[field]] for span in spans for field in ("start", "stop")),
        len(data),
    ]
    remaining = (
        b"".join(data[start:stop] for start, stop in zip(bounds[::2], bounds[1::2]))
        if spans
        else None
    )
    return (
        len(word_offsets) - 1,
        sum(span["stop"] - span["start"] for span in spans),
        remaining,
    )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once, preserving all rows.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    repeats within one text, and duplicates are detected on the original input. Each word is removed
    with its trailing whitespace. Adds ``removed_spans`` (merged half-open ranges of word indices),
    ``n_words`` and ``n_removed``.

    Texts shorter than a window are unchanged, and null texts stay null with zero words. Duplicate rows
    are treated like any other duplicate text. IDs may be null or duplicated.
    """
    if window < 1:
        raise ValueError("window must be positive")
    fingerprint_hasher = RollingHash(MULTIPLIERS[0])
    routing_hasher = RollingHash(MULTIPLIERS[2])

    def fingerprint_windows(texts: Sequence[bytes]) -> Fingerprints:
        word_hashes, bounds = hash_words(texts)
        hashes = fingerprint_hasher(word_hashes, window)
        routing_hashes = routing_hasher(word_hashes, window)
        text_indices = np.repeat(np.arange(len(texts)), np.diff(bounds))
        starts = np.flatnonzero(
            text_indices[: len(hashes)] == text_indices[window - 1 :]
        )
        return Fingerprints(
            hashes[starts],
            routing_hashes[starts],
            text_indices[starts],
            starts - bounds[text_indices[starts]],
            window,
        )

    with ScratchSpace(docs.sparkSession, "substring-dedup") as scratch:
        spans = scratch.result(
            find_repeated_spans(
                to_keyed_texts(docs, id_column, text_column),
                fingerprint_windows,
                TYPICAL_WORD_BYTES,
            )
        )
    docs_with_spans = with_text_edits(
        docs,
        id_column,
        text_column,
        spans,
        lambda edits: {"removed_spans": F.coalesce(edits["spans"], F.array())},
    )
    schema = "n_words BIGINT, n_removed BIGINT, remaining BINARY"
    return with_derived_columns(
        docs_with_spans,
        apply_row_udf(
            _cut_words, schema, text_bytes(text_column), F.col("removed_spans")
        ),
        lambda result: {
            text_column: F.coalesce(result["remaining"].cast("string"), text_column),
            "n_words": result["n_words"],
            "n_removed": result["n_removed"],
        },
    )
